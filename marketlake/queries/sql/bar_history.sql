-- One symbol's bars between two dates.
-- uses: final_daily_bars
SELECT *, row_number() OVER (ORDER BY date) AS position
FROM final_daily_bars
WHERE symbol = 'sz000001' AND date BETWEEN DATE '2025-06-01' AND DATE '2025-08-29'
