-- Each sector's value-weighted index.
-- uses: stock_returns, refresh_sector_members
SELECT *, 1000 * product(1 + weighted_ret) OVER (PARTITION BY block_code ORDER BY date) AS level
FROM (
    SELECT block_code, date, count(*) AS members, sum(ret * weight) / sum(weight) AS weighted_ret, avg(ret) AS equal_ret
    FROM stock_returns JOIN refresh_sector_members ON stock_symbol = symbol
    WHERE weight > 0
    GROUP BY ALL
)
