-- Each day's volume by the side that the tick rule gives it.
-- uses: valid_trades
SELECT symbol, date, count(*) AS trades,
       sum(if(side = 1, volume, 0))::BIGINT AS buy_volume,
       sum(if(side = -1, volume, 0))::BIGINT AS sell_volume,
       sum(if(side IS NULL, volume, 0))::BIGINT AS unsided_volume,
       coalesce(sum(side * volume) FILTER (volume >= 5000), 0)::BIGINT AS large_net_volume
FROM (
    SELECT *, last_value(step IGNORE NULLS) OVER (PARTITION BY symbol, date ORDER BY ts, seq) AS side
    FROM (
        SELECT *, nullif(sign(price - lag(price) OVER (PARTITION BY symbol, date ORDER BY ts, seq)), 0) AS step
        FROM valid_trades
    )
)
GROUP BY ALL
