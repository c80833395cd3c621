-- Bars that move by more than 11 percent after adjustment.
-- uses: derived_bars, ex_rights_preclose, align_actions
SELECT symbol, date, close, b.preclose, change_pct, actions, (date - prev_date)::INTEGER AS gap_days,
       coalesce((change_pct > 11 AND next_change < -11) OR (change_pct < -11 AND next_change > 11), false) AS reverts,
       (SELECT arg_min(a.date, (abs(a.date - b.date), a.date)) FROM align_actions AS a WHERE a.symbol = b.symbol)
           AS nearest_action
FROM (SELECT *, lead(change_pct) OVER (PARTITION BY symbol ORDER BY date) AS next_change FROM derived_bars) AS b
JOIN ex_rights_preclose USING (symbol, date)
WHERE change_pct > 11 OR change_pct < -11
