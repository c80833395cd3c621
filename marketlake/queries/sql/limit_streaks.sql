-- Runs of a stock's bars that move by 9.9 percent or more in one direction.
-- uses: derived_bars
SELECT symbol, min(date) AS start_date, max(date) AS end_date, direction, count(*) AS bars,
       last(next_change ORDER BY date) AS next_change_pct
FROM (
    SELECT *,
        count(*) FILTER (direction IS DISTINCT FROM prev_direction) OVER (PARTITION BY symbol ORDER BY date) AS streak
    FROM (
        SELECT symbol, date, CASE WHEN change_pct >= 9.9 THEN 'up' WHEN change_pct <= -9.9 THEN 'down' END AS direction,
               lag(direction) OVER series AS prev_direction, lead(change_pct) OVER series AS next_change
        FROM derived_bars
        WHERE class = 'stock'
        WINDOW series AS (PARTITION BY symbol ORDER BY date)
    )
)
WHERE direction IS NOT NULL
GROUP BY symbol, direction, streak
