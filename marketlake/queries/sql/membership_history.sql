-- Runs of consecutive pulls that hold a pair.
-- uses: pulled_members
SELECT stock_symbol, block_code, min(pulled_on) AS valid_from, last(next_pull ORDER BY pulled_on) AS valid_to,
       count(*) AS pulls
FROM (
    SELECT *, number - row_number() OVER (PARTITION BY stock_symbol, block_code ORDER BY pulled_on) AS spell
    FROM pulled_members
    JOIN (
        SELECT pulled_on, row_number() OVER (ORDER BY pulled_on) AS number,
               lead(pulled_on) OVER (ORDER BY pulled_on) AS next_pull
        FROM (SELECT DISTINCT pulled_on FROM member_listing)
    ) USING (pulled_on)
)
GROUP BY stock_symbol, block_code, spell
