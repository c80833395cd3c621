-- Each stock and fund on every trading day of its life.
-- uses: derived_bars, trading_days
SELECT d.symbol, d.date, b.date AS bar_date, adj_close, if(b.date < d.date, 0, volume) AS volume,
       b.date < d.date AS filled
FROM (
    SELECT symbol, date
    FROM (SELECT symbol, min(date) AS first_date, max(date) AS last_date FROM derived_bars WHERE close > 0 GROUP BY ALL)
    JOIN trading_days ON date BETWEEN first_date AND last_date
) AS d
ASOF JOIN (FROM derived_bars WHERE close > 0) AS b ON d.symbol = b.symbol AND d.date >= b.date
