-- The members that every two sectors share.
-- uses: refresh_sector_members
SELECT a.block_code AS block_a, b.block_code AS block_b, a.members AS size_a, b.members AS size_b, count(*) AS shared,
       shared / (size_a + size_b - shared) AS jaccard, shared / least(size_a, size_b) AS containment
FROM (SELECT *, count(*) OVER (PARTITION BY block_code) AS members FROM refresh_sector_members) AS a
JOIN (SELECT *, count(*) OVER (PARTITION BY block_code) AS members FROM refresh_sector_members) AS b
    ON a.stock_symbol = b.stock_symbol AND a.block_code < b.block_code
GROUP BY block_a, block_b, size_a, size_b
