-- The class and price scale of every symbol with daily bars.
-- uses: class_patterns
SELECT symbol, coalesce(class, 'unknown') AS class, if(class IN ('etf', 'bstock'), 1000, 100) AS price_scale
FROM (SELECT DISTINCT symbol FROM daily_bars)
LEFT JOIN class_patterns ON regexp_matches(symbol, pattern)
