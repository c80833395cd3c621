-- The final minute bars, with their time as a backup writes it.
-- uses: final_minute_bars
SELECT *, strftime(datetime, '%Y-%m-%dT%H:%M:%S') || '+08:00' AS datetime_text FROM final_minute_bars
