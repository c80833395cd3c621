-- Runs of a symbol's trades that are at most 60 seconds apart.
-- uses: valid_trades
SELECT symbol, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS trades, sum(volume)::BIGINT AS volume,
       max(price) AS high, min(price) AS low
FROM (
    SELECT *, count(*) FILTER (ts > prev_ts + INTERVAL 60 SECONDS) OVER (PARTITION BY symbol ORDER BY ts, seq) AS burst
    FROM (SELECT *, lag(ts) OVER (PARTITION BY symbol ORDER BY ts, seq) AS prev_ts FROM valid_trades)
)
GROUP BY symbol, burst
