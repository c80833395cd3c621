-- Runs of trading days on which a symbol has no bar.
-- uses: trading_days
SELECT symbol, min(date) AS start_date, max(date) AS end_date, count(*) AS days,
       count(*) FILTER (date IN (SELECT date FROM daily_bars)) AS market_days
FROM (
    SELECT symbol, date, number - row_number() OVER (PARTITION BY symbol ORDER BY date) AS spell
    FROM (SELECT symbol, min(date) AS first_date, max(date) AS last_date FROM daily_bars GROUP BY symbol) AS s
    JOIN (SELECT date, row_number() OVER (ORDER BY date) AS number FROM trading_days) AS t
        ON t.date > first_date AND t.date < last_date
    WHERE NOT EXISTS (FROM daily_bars AS b WHERE b.symbol = s.symbol AND b.date = t.date)
)
GROUP BY symbol, spell
