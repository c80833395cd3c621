-- The updates that are due on each of 31 days, for three states of a store.
-- uses: trading_days, daily_metrics, adjust_factors
SELECT *,
       NOT EXISTS (FROM holidays) OR daily_latest < last_trading_day AS need_daily,
       NOT EXISTS (FROM holidays) OR daily_latest < last_trading_day AS need_actions,
       NOT EXISTS (FROM holidays) OR daily_latest < last_trading_day AS need_holidays,
       NOT EXISTS (FROM holidays) OR daily_latest < last_trading_day
           OR coalesce(metrics_latest, '-infinity') < daily_latest AS need_metrics,
       NOT EXISTS (FROM holidays) OR daily_latest < last_trading_day
           OR coalesce(metrics_latest, '-infinity') < daily_latest
           OR coalesce(factors_latest, '-infinity') < coalesce(metrics_latest, '-infinity') AS need_factors
FROM (
    SELECT state, today,
           coalesce((SELECT max(date) FROM trading_days WHERE date BETWEEN today - 29 AND today), today - 30)
               AS last_trading_day,
           daily_latest,
           if(state != 'bars', (SELECT max(date) FROM daily_metrics), NULL) AS metrics_latest,
           if(state = 'complete', (SELECT max(date) FROM adjust_factors), NULL) AS factors_latest
    FROM (
        SELECT unnest(['bars', 'metrics', 'complete']) AS state, *
        FROM (
            SELECT max(date) AS daily_latest,
                   unnest(generate_series(max(date), max(date) + 30, INTERVAL 1 DAY))::DATE AS today
            FROM daily_bars
        )
    )
)
