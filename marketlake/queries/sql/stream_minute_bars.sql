-- The streamed minute bars, once all ticks are in.
-- uses: ticks_to_minute_bars
SELECT * FROM ticks_to_minute_bars
