-- Mean returns against the market around ex-dates.
-- uses: stock_returns, ex_rights_preclose
SELECT *, sum(mean_abnormal) OVER (PARTITION BY kind ORDER BY bar_offset) AS cumulative
FROM (
    SELECT if(bonus = 0 AND rights = 0 AND split = 1, 'cash', 'shares') AS kind,
           (near.number - event.number)::INTEGER AS bar_offset, count(*) AS events, avg(abnormal) AS mean_abnormal
    FROM stock_returns AS event
    JOIN ex_rights_preclose USING (symbol, date)
    JOIN (SELECT symbol, number, ret - avg(ret) OVER (PARTITION BY date) AS abnormal FROM stock_returns) AS near
        ON near.symbol = event.symbol AND abs(near.number - event.number) <= 10
    WHERE actions > 0
    GROUP BY ALL
)
