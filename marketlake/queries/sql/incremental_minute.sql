-- The stored minute bars, and those from the ticks of later days.
-- uses: final_minute_bars, ticks_to_minute_bars
SELECT *, false AS appended FROM final_minute_bars
UNION ALL
SELECT * EXCLUDE (trades), true
FROM ticks_to_minute_bars
WHERE datetime::DATE > coalesce((SELECT max(datetime)::DATE FROM minute_bars), (SELECT max(ts)::DATE - 1 FROM ticks))
