-- Every day of the years that have bars.
-- uses: trading_days
SELECT d.date,
       d.date IN (SELECT date FROM holidays) AS is_holiday,
       isodow(d.date) > 5 AS is_weekend,
       d.date IN (SELECT date FROM trading_days) AS is_trading_day,
       coalesce((SELECT max(t.date) FROM trading_days AS t WHERE t.date BETWEEN d.date - 29 AND d.date), d.date - 30)
           AS last_trading_day,
       (SELECT count(DISTINCT symbol) FROM daily_bars AS b WHERE b.date = d.date) AS symbols
FROM (
    SELECT unnest(generate_series(
        make_date(year(min(date)), 1, 1), make_date(year(max(date)), 12, 31), INTERVAL 1 DAY
    ))::DATE AS date
    FROM daily_bars
) AS d
