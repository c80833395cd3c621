-- Forward-adjusted stock prices.
-- uses: derived_bars
SELECT symbol, date,
       round(open * hfq_factor / latest, 2) + 0.0 AS open,
       round(high * hfq_factor / latest, 2) + 0.0 AS high,
       round(low * hfq_factor / latest, 2) + 0.0 AS low,
       round(close * hfq_factor / latest, 2) + 0.0 AS close,
       round(preclose * hfq_factor / latest, 2) + 0.0 AS preclose,
       volume, amount, turnover, floatmv, totalmv, change_pct, amplitude, hfq_factor / latest AS qfq_factor
FROM derived_bars
WHERE class = 'stock'
