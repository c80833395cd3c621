-- Each positive adjusted close with the peak so far and its fall from it.
-- uses: derived_bars
SELECT symbol, date, adj_close, max(adj_close) OVER (PARTITION BY symbol ORDER BY date) AS peak,
       1 - adj_close / peak AS drawdown
FROM derived_bars
WHERE adj_close > 0
