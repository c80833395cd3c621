-- Daily returns net of corporate actions.
-- uses: derived_bars
SELECT symbol, date, class, close / preclose - 1 AS ret, turnover,
       lag(floatmv) OVER (PARTITION BY symbol ORDER BY date) AS weight
FROM derived_bars
QUALIFY prev_date IS NOT NULL AND close > 0 AND prev_close > 0 AND preclose > 0
