-- Trades 3 percent or more away from the last positive close, per symbol, date and direction.
-- uses: valid_trades, final_daily_bars
SELECT t.symbol, t.date, if(price >= close * 1.03, 'up', 'down') AS direction, close AS reference_close,
       min(ts) AS first_ts, first(price ORDER BY ts, seq) AS first_price, count(*) AS breaches
FROM valid_trades AS t
ASOF JOIN (FROM final_daily_bars WHERE close > 0) AS b ON t.symbol = b.symbol AND t.date > b.date
WHERE price >= close * 1.03 OR price <= close * 0.97
GROUP BY ALL
