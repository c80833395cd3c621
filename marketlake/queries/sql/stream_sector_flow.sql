-- Each sector's trades in ten-minute windows that start every five minutes.
-- uses: valid_trades, refresh_sector_members
SELECT block_code, window_start, count(*) AS trades, sum(volume)::BIGINT AS volume, sum(price * volume) AS amount
FROM (SELECT *, time_bucket(INTERVAL 5 MINUTES, ts) - to_minutes(unnest([0, 5])) AS window_start FROM valid_trades)
JOIN refresh_sector_members ON stock_symbol = symbol
GROUP BY ALL
