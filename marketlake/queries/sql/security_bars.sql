-- The final daily bars of stocks and funds, with their class and the bar before.
-- uses: final_daily_bars, symbols_by_class
SELECT bars.*, class, lag(date) OVER series AS prev_date, coalesce(lag(close) OVER series, close) AS prev_close
FROM final_daily_bars AS bars JOIN symbols_by_class USING (symbol)
WINDOW series AS (PARTITION BY symbol ORDER BY date)
