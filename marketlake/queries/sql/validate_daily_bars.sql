-- Every rule that the rows of a symbol and date, or their final bar, break.
-- uses: final_daily_bars, trading_days
SELECT symbol, date, rule, stored_rows
FROM (
    SELECT symbol, date, stored_rows,
           unnest([
               if(different_rows < stored_rows, 'copies', NULL),
               if(different_rows > 1, 'versions', NULL),
               if(open <= 0 OR high <= 0 OR low <= 0 OR close <= 0, 'price', NULL),
               if(high < open OR high < low OR high < close OR low > open OR low > close, 'range', NULL),
               if(volume <= 0, 'no_volume', NULL),
               if(volume > 0 AND (amount / volume < low / 2 OR amount / volume > high * 2), 'amount', NULL),
               if(date NOT IN (SELECT date FROM trading_days), 'closed_day', NULL)
           ]) AS rule
    FROM final_daily_bars
    JOIN (
        SELECT symbol, date, count(*) AS stored_rows,
               count(DISTINCT (open, high, low, close, amount, volume)) AS different_rows
        FROM daily_bars
        GROUP BY ALL
    ) USING (symbol, date)
)
WHERE rule IS NOT NULL
