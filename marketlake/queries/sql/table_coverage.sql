-- Rows, keys and date range of the main tables.
SELECT 'daily_bars' AS table_name, count(*) AS row_count, count(DISTINCT (symbol, date)) AS key_count,
       min(date)::DATE AS first_date, max(date)::DATE AS last_date
FROM daily_bars
UNION ALL
SELECT 'minute_bars', count(*), count(DISTINCT (symbol, datetime)), min(datetime)::DATE, max(datetime)::DATE
FROM minute_bars
UNION ALL
SELECT 'ticks', count(*), count(DISTINCT seq), min(ts)::DATE, max(ts)::DATE FROM ticks
UNION ALL
SELECT 'corporate_actions', count(*), count(DISTINCT seq), min(date)::DATE, max(date)::DATE FROM corporate_actions
UNION ALL
SELECT 'holidays', count(*), count(DISTINCT date), min(date)::DATE, max(date)::DATE FROM holidays
