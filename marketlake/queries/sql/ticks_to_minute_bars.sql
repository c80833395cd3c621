-- One bar per symbol and minute with a valid trade.
-- uses: valid_trades
SELECT symbol, first(price ORDER BY ts, seq) AS open, max(price) AS high, min(price) AS low,
       last(price ORDER BY ts, seq) AS close, sum(price * volume) AS amount, sum(volume)::BIGINT AS volume,
       date_trunc('minute', ts) AS datetime, count(*) AS trades
FROM valid_trades
GROUP BY symbol, datetime
