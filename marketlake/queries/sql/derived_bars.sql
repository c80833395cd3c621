-- Each stock and fund bar with its metrics, its factor and its symbol's latest factor.
-- uses: security_bars, daily_metrics, adjust_factors, latest_factor
SELECT bars.*, preclose, turnover, floatmv, totalmv, change_pct, amplitude, hfq_factor,
       nullif(latest.latest_factor, 0) AS latest, bars.close * hfq_factor AS adj_close
FROM security_bars AS bars
JOIN daily_metrics USING (symbol, date)
JOIN adjust_factors USING (symbol, date)
JOIN latest_factor AS latest ON latest.symbol = bars.symbol
