-- One symbol's metrics.
-- uses: daily_metrics
SELECT *, row_number() OVER (ORDER BY date) AS position FROM daily_metrics WHERE symbol = 'sz000001'
