-- The share capital in force on each stock and fund bar.
-- uses: security_bars
SELECT symbol, date, shares.c1 AS float_shares, shares.c2 AS total_shares, source
FROM (
    SELECT b.symbol, b.date,
           arg_max({c1: c3, c2: c4}, (e.date, seq)) FILTER (e.date <= b.date) AS latest,
           arg_min({c1: c1, c2: c2}, (e.date, seq)) AS opening,
           arg_min({c1: c3, c2: c4}, (e.date, seq)) FILTER (c3 > 0) AS earliest,
           CASE WHEN latest IS NOT NULL THEN 'event'
                WHEN opening['c1'] > 0 THEN 'before'
                WHEN earliest IS NOT NULL THEN 'after'
                ELSE 'none' END AS source,
           CASE source WHEN 'event' THEN latest WHEN 'before' THEN opening WHEN 'after' THEN earliest
                       ELSE {c1: 0, c2: 0} END AS shares
    FROM security_bars AS b
    LEFT JOIN corporate_actions AS e ON e.symbol = b.symbol AND e.category IN (2, 3, 5, 7, 8, 9, 10)
    GROUP BY b.symbol, b.date
)
