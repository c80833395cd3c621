-- The greatest version of each minute bar, a null ranking lowest.
SELECT symbol, open, high, low, close, amount, volume, datetime
FROM minute_bars
QUALIFY row_number() OVER (
    PARTITION BY symbol, datetime
    ORDER BY volume DESC NULLS LAST, amount DESC NULLS LAST, close DESC, high DESC, low DESC, open DESC
) = 1
