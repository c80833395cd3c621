-- Each day's stocks per market and overall.
-- uses: derived_bars
SELECT *, (sum(advancers - decliners) OVER (PARTITION BY market ORDER BY date))::BIGINT AS ad_line
FROM (
    SELECT date, coalesce(symbol[:2], 'all') AS market, count(*) AS stocks,
           count(*) FILTER (change_pct > 0) AS advancers, count(*) FILTER (change_pct < 0) AS decliners,
           median(change_pct) AS median_change, sum(amount) AS amount, sum(floatmv) AS floatmv
    FROM derived_bars
    WHERE class = 'stock'
    GROUP BY date, ROLLUP (symbol[:2])
)
