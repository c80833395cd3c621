-- One symbol's bars between two dates, with their metrics and factors.
-- uses: bar_history, daily_metrics, adjust_factors
SELECT bars.* EXCLUDE (position), preclose, change_pct, amplitude, turnover, floatmv, totalmv, hfq_factor, position
FROM bar_history AS bars
LEFT JOIN daily_metrics USING (symbol, date)
LEFT JOIN adjust_factors USING (symbol, date)
