-- Each sector's weekly growth and rank, from the members it had at the time.
-- uses: stock_returns, membership_history
SELECT block_code, date_trunc('week', date)::DATE AS week_start, block_type, product(1 + ret) AS growth,
       (row_number() OVER (PARTITION BY block_type, week_start ORDER BY round(growth, 9) DESC, block_code))::INTEGER
           AS position
FROM (
    SELECT block_code, date, avg(ret) AS ret
    FROM stock_returns
    JOIN membership_history ON stock_symbol = symbol AND valid_from <= date AND coalesce(valid_to > date, true)
    GROUP BY ALL
)
JOIN (
    SELECT CASE market WHEN 0 THEN 'sz' WHEN 2 THEN 'bj' ELSE 'sh' END || code AS block_code,
           CASE min(type_id) WHEN 3 THEN 'concept' WHEN 4 THEN 'style' WHEN 5 THEN 'region' ELSE 'industry' END
               AS block_type
    FROM sector_listing
    WHERE type_id IN (3, 4, 5, 7, 8, 9)
    GROUP BY block_code
) USING (block_code)
GROUP BY block_code, week_start, block_type
