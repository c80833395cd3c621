-- Each stock's growth in each calendar month.
-- uses: stock_returns
SELECT symbol, date_trunc('month', date)::DATE AS month_start, product(1 + ret ORDER BY date) AS growth
FROM stock_returns
GROUP BY ALL
