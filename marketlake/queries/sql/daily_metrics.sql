-- Change, amplitude, turnover and market values of each stock and fund bar. Adding 0 turns -0.0 into 0.0.
-- uses: security_bars, ex_rights_preclose, shares_asof
SELECT date, symbol, close, preclose,
       if(preclose > 0, round((close - preclose) / preclose * 100, 2), 0) + 0.0 AS change_pct,
       if(preclose > 0, round((high - low) / preclose * 100, 2), 0) + 0.0 AS amplitude,
       if(float_shares > 0, round(volume / (float_shares * 10000), 6), 0) + 0.0 AS turnover,
       if(float_shares > 0, round(float_shares * 10000 * close, 2), 0) + 0.0 AS floatmv,
       if(total_shares > 0, round(total_shares * 10000 * close, 2), 0) + 0.0 AS totalmv
FROM security_bars
JOIN ex_rights_preclose USING (symbol, date)
JOIN shares_asof USING (symbol, date)
