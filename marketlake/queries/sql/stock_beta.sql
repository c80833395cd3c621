-- Each stock's yearly regression on the value-weighted market.
-- uses: stock_returns
SELECT symbol, year(date)::INTEGER AS year, count(*) AS days,
       if(min(market) = max(market), NULL, covar_pop(ret, market) / var_pop(market)) AS beta,
       avg(ret) - beta * avg(market) AS alpha, stddev_samp(ret) AS volatility
FROM stock_returns
JOIN (SELECT date, sum(ret * weight) / sum(weight) AS market FROM stock_returns WHERE weight > 0 GROUP BY date)
    USING (date)
GROUP BY symbol, year(date)
HAVING count(*) >= 20
