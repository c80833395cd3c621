-- The weekdays that are no holidays, from well before the first bar to well after the last.
SELECT date
FROM (SELECT unnest(generate_series(min(date) - 400, max(date) + 400, INTERVAL 1 DAY))::DATE AS date FROM daily_bars)
WHERE isodow(date) <= 5 AND date NOT IN (SELECT date FROM holidays)
