-- Each symbol's mean share of the day's volume in each session minute.
-- uses: session_bars
SELECT symbol, minute_of_day::INTEGER AS minute_of_day, days, coalesce(sum(share), 0) / days AS mean_share,
       sum(coalesce(sum(share), 0) / days) OVER (PARTITION BY symbol ORDER BY minute_of_day) AS cumulative_share
FROM (
    SELECT symbol, count(DISTINCT date) AS days, unnest(range(570, 690) || range(780, 900)) AS minute_of_day
    FROM session_bars
    WHERE volume > 0
    GROUP BY symbol
)
LEFT JOIN (
    SELECT symbol, minute_of_day, volume / sum(volume) OVER (PARTITION BY symbol, date) AS share
    FROM session_bars
    WHERE volume > 0
) USING (symbol, minute_of_day)
GROUP BY symbol, minute_of_day, days
