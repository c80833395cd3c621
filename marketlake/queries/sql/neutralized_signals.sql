-- Three signals, clipped around their daily median and cleared of size and industry.
-- uses: stock_returns, membership_history
WITH industries AS (
    SELECT CASE market WHEN 0 THEN 'sz' WHEN 2 THEN 'bj' ELSE 'sh' END || code AS block_code
    FROM sector_listing WHERE type_id IN (3, 4, 5, 7, 8, 9) GROUP BY block_code HAVING min(type_id) = 7
), wide AS (
    SELECT symbol, date, ln(weight) AS size, product(1 + ret) OVER recent AS momentum,
           stddev_samp(ret) OVER recent AS volatility, avg(turnover) OVER recent AS turnover
    FROM stock_returns
    WINDOW recent AS (PARTITION BY symbol ORDER BY date ROWS 19 PRECEDING)
    QUALIFY weight > 0 AND number >= 20
), signals AS (
    SELECT *, median(raw) OVER (PARTITION BY date, signal) AS centre,
           (SELECT min(block_code) FROM membership_history JOIN industries USING (block_code)
            WHERE stock_symbol = symbol AND valid_from <= date AND coalesce(valid_to > date, true)) AS industry
    FROM wide UNPIVOT (raw FOR signal IN (momentum, volatility, turnover))
), clipped AS (
    SELECT *, least(greatest(raw, centre - 5 * spread), centre + 5 * spread) AS clipped
    FROM (SELECT *, median(abs(raw - centre)) OVER (PARTITION BY date, signal) AS spread FROM signals)
), centred AS (
    SELECT *, clipped - avg(clipped) OVER peers AS y,
           if(min(size) OVER peers < max(size) OVER peers, size - avg(size) OVER peers, 0) AS x
    FROM clipped
    WINDOW peers AS (PARTITION BY date, signal, industry)
)
SELECT symbol, date, signal, industry, raw, clipped,
       y - x * coalesce(sum(x * y) OVER cell / nullif(sum(x * x) OVER cell, 0), 0) AS neutral
FROM centred
WINDOW cell AS (PARTITION BY date, signal)
