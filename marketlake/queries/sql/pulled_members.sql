-- The distinct pairs of member and sector in every pull.
SELECT DISTINCT ['sz', 'sh', 'bj'][m.market + 1] || m.code AS stock_symbol,
                CASE s.market WHEN 0 THEN 'sz' WHEN 2 THEN 'bj' ELSE 'sh' END || s.code AS block_code,
                m.pulled_on
FROM member_listing AS m
JOIN sector_listing AS s ON s.code = m.sector_code
WHERE m.market IN (0, 1, 2) AND s.type_id IN (3, 4, 5, 7, 8, 9)
