-- Each trade with the day's running totals and the volume of the last 300 seconds.
-- uses: valid_trades
SELECT seq, symbol, ts, price, (sum(volume) OVER so_far)::BIGINT AS day_volume,
       sum(price * volume) OVER so_far / sum(volume) OVER so_far AS vwap,
       (sum(volume) OVER (PARTITION BY symbol, date ORDER BY ts RANGE INTERVAL 300 SECONDS PRECEDING))::BIGINT
           AS recent_volume
FROM valid_trades
WINDOW so_far AS (PARTITION BY symbol, date ORDER BY ts, seq)
