-- The cumulative backward factor. Folding a list multiplies strictly in date order, which product() does not.
-- uses: security_bars, ex_rights_preclose
SELECT symbol, date,
       list_reduce(
           list_prepend(1::DOUBLE, list(ratio) FILTER (abs(ratio - 1) >= 1e-9) OVER series),
           lambda factor, step: factor * step
       ) AS hfq_factor
FROM (
    SELECT symbol, date, if(prev_date IS NULL OR preclose = 0, 1, b.prev_close / preclose) AS ratio
    FROM security_bars AS b JOIN ex_rights_preclose USING (symbol, date)
)
WINDOW series AS (PARTITION BY symbol ORDER BY date)
