-- The greatest version of each daily bar.
SELECT symbol, open, high, low, close, amount, volume, date
FROM daily_bars
QUALIFY row_number() OVER (
    PARTITION BY symbol, date ORDER BY volume DESC, amount DESC, close DESC, high DESC, low DESC, open DESC
) = 1
