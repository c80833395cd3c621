-- Each stock and fund bar with its merged price actions and its restated previous close.
-- uses: security_bars, align_actions
SELECT *,
       CASE WHEN actions = 0 OR 10 + rights + bonus = 0 THEN prev_close
            ELSE ((prev_close * 10 - cash) + rights * rights_price) / (10 + rights + bonus) / split END AS preclose
FROM (
    SELECT b.symbol, b.date, b.prev_close,
           count(a.seq) AS actions,
           coalesce(sum(c1 ORDER BY a.date, seq) FILTER (category = 1), 0) AS cash,
           coalesce(sum(c3 ORDER BY a.date, seq) FILTER (category = 1), 0) AS bonus,
           coalesce(sum(c4 ORDER BY a.date, seq) FILTER (category = 1), 0) AS rights,
           coalesce(last(c2 ORDER BY a.date, seq) FILTER (category = 1 AND c2 > 0), 0) AS rights_price,
           coalesce(product(c3 ORDER BY a.date, seq) FILTER (category = 11), 1) AS split
    FROM security_bars AS b
    LEFT JOIN align_actions AS a ON a.symbol = b.symbol AND a.bar_date = b.date
    GROUP BY b.symbol, b.date, b.prev_close
)
