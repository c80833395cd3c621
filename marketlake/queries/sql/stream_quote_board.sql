-- Each symbol's last trade and the totals of that date.
-- uses: valid_trades
SELECT symbol, max(ts) AS last_ts, last(price ORDER BY ts, seq) AS last_price, first(price ORDER BY ts, seq) AS open,
       max(price) AS high, min(price) AS low, sum(volume)::BIGINT AS volume, sum(price * volume) AS amount,
       count(*) AS trades
FROM (FROM valid_trades QUALIFY date = max(date) OVER (PARTITION BY symbol))
GROUP BY symbol
