-- Stocks in fifths by their last three months, and each fifth's growth in the next.
-- uses: monthly_growth
SELECT month_start, quintile, count(*) AS stocks, avg(score) AS mean_score, count(growth) AS held,
       avg(growth) AS mean_growth
FROM (
    SELECT m.month_start, symbol, product(growth ORDER BY past.month_start) AS score,
           (5 * (row_number() OVER (PARTITION BY m.month_start ORDER BY round(score, 9), symbol) - 1)
               // count(*) OVER (PARTITION BY m.month_start) + 1)::INTEGER AS quintile
    FROM (SELECT DISTINCT month_start FROM monthly_growth) AS m
    JOIN monthly_growth AS past
        ON past.month_start >= m.month_start - INTERVAL 3 MONTHS AND past.month_start < m.month_start
    GROUP BY m.month_start, symbol
    HAVING count(*) = 3
)
LEFT JOIN monthly_growth USING (symbol, month_start)
GROUP BY ALL
