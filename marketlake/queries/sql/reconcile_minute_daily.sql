-- Minute bars rolled up to days, against the daily bars.
-- uses: final_minute_bars, final_daily_bars
SELECT m.*, d.close AS daily_close, d.volume AS daily_volume,
       CASE WHEN d.symbol IS NULL THEN 'no_daily'
            WHEN greatest(abs(m.open - d.open), abs(m.high - d.high), abs(m.low - d.low), abs(m.close - d.close))
                > 0.0005 THEN 'price_differs'
            WHEN m.volume IS DISTINCT FROM d.volume THEN 'volume_differs'
            ELSE 'match' END AS status
FROM (
    SELECT symbol, datetime::DATE AS date, count(*) AS minutes, first(open ORDER BY datetime) AS open,
           max(high) AS high, min(low) AS low, last(close ORDER BY datetime) AS close, sum(volume)::BIGINT AS volume
    FROM final_minute_bars
    GROUP BY ALL
) AS m
LEFT JOIN final_daily_bars AS d ON d.symbol = m.symbol AND d.date = m.date
