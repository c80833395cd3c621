-- The daily rank correlation of turnover with the next return.
-- uses: stock_returns
SELECT date, count(*) AS stocks, if(min(x) = max(x) OR min(y) = max(y), NULL, corr(x, y)) AS rank_ic
FROM (
    SELECT date,
           rank() OVER (PARTITION BY date ORDER BY turnover)
               + (count(*) OVER (PARTITION BY date, turnover) - 1) / 2 AS x,
           rank() OVER (PARTITION BY date ORDER BY next_ret)
               + (count(*) OVER (PARTITION BY date, next_ret) - 1) / 2 AS y
    FROM (
        SELECT date, turnover, round(lead(ret) OVER (PARTITION BY symbol ORDER BY date), 12) + 0.0 AS next_ret
        FROM stock_returns
    )
    WHERE turnover > 0 AND next_ret IS NOT NULL
)
GROUP BY date
HAVING count(*) >= 5
