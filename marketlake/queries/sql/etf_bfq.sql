-- Unadjusted fund prices with both factors.
-- uses: derived_bars
SELECT symbol, date, open, high, low, close, preclose,
       volume, amount, turnover, floatmv, totalmv, change_pct, amplitude, hfq_factor, hfq_factor / latest AS qfq_factor
FROM derived_bars
WHERE class = 'etf'
