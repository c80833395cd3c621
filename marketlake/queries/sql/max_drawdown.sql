-- Each symbol's worst fall from a peak.
-- uses: drawdowns
SELECT symbol, worst.drawdown AS max_drawdown,
       min(bar.date) FILTER (worst.drawdown > 0 AND bar.adj_close = worst.peak) AS peak_date,
       if(worst.drawdown > 0, worst.date, NULL) AS trough_date,
       min(bar.date) FILTER (worst.drawdown > 0 AND bar.date > worst.date AND bar.adj_close >= worst.peak)
           AS recovery_date,
       last(bar.adj_close ORDER BY bar.date) / first(bar.adj_close ORDER BY bar.date) AS growth
FROM (FROM drawdowns QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY drawdown DESC, date) = 1) AS worst
JOIN drawdowns AS bar USING (symbol)
GROUP BY symbol, worst.drawdown, worst.date
