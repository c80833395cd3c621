-- One stock's forward-adjusted prices.
-- uses: stock_qfq
SELECT *, row_number() OVER (ORDER BY date) AS position FROM stock_qfq WHERE symbol = 'sz000001'
