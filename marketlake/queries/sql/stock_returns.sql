-- The daily returns of stocks, numbered along each symbol.
-- uses: daily_returns
SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date) AS number FROM daily_returns WHERE class = 'stock'
