-- Each symbol's factor on its last bar.
-- uses: adjust_factors
SELECT symbol, max(date) AS date, arg_max(hfq_factor, date) AS latest_factor
FROM adjust_factors
GROUP BY symbol
