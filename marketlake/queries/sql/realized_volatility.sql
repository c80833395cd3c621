-- Daily volatility from minute returns.
-- uses: final_minute_bars
SELECT symbol, date, count(*) AS return_count, sqrt(sum(step * step)) AS volatility,
       sqrt(coalesce(sum(step * step) FILTER (step < 0), 0)) AS downside, max(abs(step)) AS largest_move
FROM (
    SELECT symbol, datetime::DATE AS date,
           ln(close / lag(close) OVER (PARTITION BY symbol, datetime::DATE ORDER BY datetime)) AS step
    FROM final_minute_bars
    WHERE close > 0
)
WHERE step IS NOT NULL
GROUP BY ALL
