-- The runs of session minutes without a bar, found by listing every minute of every day that has bars.
-- uses: session_bars
SELECT symbol, min(datetime) AS first_minute, max(datetime) AS last_minute, count(*)::INTEGER AS minutes,
       CASE WHEN min(slot) = 0 THEN 'open' WHEN max(slot) = 239 THEN 'close' ELSE 'inside' END AS place
FROM (
    SELECT *, slot - row_number() OVER (PARTITION BY symbol, date ORDER BY slot) AS run
    FROM (
        SELECT *, date + to_minutes(if(slot < 120, 570 + slot, 660 + slot)) AS datetime
        FROM (SELECT symbol, date, unnest(range(240)) AS slot FROM (SELECT DISTINCT symbol, date FROM session_bars))
    )
    ANTI JOIN session_bars USING (symbol, datetime)
)
GROUP BY symbol, date, run
