-- Backward-adjusted fund prices.
-- uses: derived_bars
SELECT symbol, date,
       round(open * hfq_factor, 3) + 0.0 AS open,
       round(high * hfq_factor, 3) + 0.0 AS high,
       round(low * hfq_factor, 3) + 0.0 AS low,
       round(close * hfq_factor, 3) + 0.0 AS close,
       round(preclose * hfq_factor, 3) + 0.0 AS preclose,
       volume, amount, turnover, floatmv, totalmv, change_pct, amplitude, hfq_factor
FROM derived_bars
WHERE class = 'etf'
