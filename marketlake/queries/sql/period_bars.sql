-- Backward-adjusted weekly and monthly bars.
-- uses: derived_bars
SELECT symbol, period, date_trunc(period, date)::DATE AS period_start, first(open * hfq_factor ORDER BY date) AS open,
       max(high * hfq_factor) AS high, min(low * hfq_factor) AS low, last(adj_close ORDER BY date) AS close,
       sum(volume)::BIGINT AS volume, sum(amount) AS amount, count(*) AS bars, max(date) AS last_date
FROM (SELECT *, unnest(['week', 'month']) AS period FROM derived_bars WHERE close > 0)
GROUP BY ALL
