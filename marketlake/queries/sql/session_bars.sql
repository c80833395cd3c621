-- The final minute bars that start within a session.
-- uses: final_minute_bars
SELECT *, datetime::DATE AS date, (hour(datetime) * 60 + minute(datetime))::INTEGER AS minute_of_day
FROM final_minute_bars
WHERE (datetime::TIME >= '09:30' AND datetime::TIME < '11:30')
   OR (datetime::TIME >= '13:00' AND datetime::TIME < '15:00')
