-- Every past market day replayed on every day's holdings of every sector, and the tails of the losses.
-- uses: stock_returns, refresh_sector_members, sector_index
WITH market_days AS (
    SELECT date, row_number() OVER (ORDER BY date) - 1 AS day FROM (SELECT DISTINCT date FROM stock_returns)
), pasts AS (
    SELECT symbol, date, day, weight,
           list(coalesce(ret, 0)) OVER (PARTITION BY symbol ORDER BY day ROWS BETWEEN 250 PRECEDING AND 1 PRECEDING) AS past
    FROM (SELECT DISTINCT symbol FROM stock_returns) CROSS JOIN market_days LEFT JOIN stock_returns USING (symbol, date)
), losses AS (
    SELECT block_code, date, 0 - sum(weight * ret) / sum(weight) AS loss
    FROM (
        SELECT block_code, date, weight, unnest(past) AS ret, generate_subscripts(past, 1) AS scenario
        FROM pasts JOIN refresh_sector_members ON stock_symbol = symbol
        WHERE weight > 0 AND day >= 60
    )
    GROUP BY block_code, date, scenario
), tails AS (
    SELECT block_code, date, confidence, scenarios, worst[1:(scenarios * (100 - confidence) + 99) // 100] AS tail
    FROM (SELECT block_code, date, count(*) AS scenarios, max(loss, 13) AS worst FROM losses GROUP BY ALL),
         (VALUES (95), (99)) AS levels (confidence)
)
SELECT block_code, date, confidence, scenarios, tail[-1] AS value_at_risk, list_avg(tail) AS expected_shortfall,
       0 - weighted_ret AS actual_loss, actual_loss - value_at_risk > 1e-9 AS breach
FROM tails JOIN sector_index USING (block_code, date)
