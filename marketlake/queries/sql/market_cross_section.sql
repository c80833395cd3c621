-- All stocks' metrics on one date.
-- uses: derived_bars
SELECT date, symbol, class, close, preclose, change_pct, amplitude, turnover, floatmv, totalmv
FROM derived_bars
WHERE class = 'stock' AND date = DATE '2025-09-19'
