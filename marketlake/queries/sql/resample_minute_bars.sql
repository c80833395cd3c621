-- Bars of 5, 15, 30 and 60 minutes, counted from each session's start.
-- uses: session_bars
SELECT symbol, width, bucket AS datetime, first(open ORDER BY minute_of_day) AS open, max(high) AS high,
       min(low) AS low, last(close ORDER BY minute_of_day) AS close, sum(amount) AS amount,
       sum(volume)::BIGINT AS volume, count(*) AS bars
FROM (
    SELECT *,
        time_bucket(to_minutes(width), datetime, date + if(hour(datetime) < 12, TIME '09:30', TIME '13:00')) AS bucket
    FROM (SELECT *, unnest([5, 15, 30, 60]) AS width FROM session_bars)
)
GROUP BY symbol, width, bucket
