-- Every rule that a distinct corporate-action record breaks.
-- uses: align_actions, ex_rights_preclose
SELECT *
FROM (
    SELECT seq, r.symbol, r.date, r.category, r.c1, r.c2, r.c3, r.c4, records,
           unnest([
               if(records > 1, 'repeated', NULL),
               if(r.category NOT BETWEEN 1 AND 14, 'unknown_category', NULL),
               if(r.symbol NOT IN (SELECT symbol FROM daily_bars), 'no_bars', NULL),
               if(isodow(priced.date) > 5 OR priced.date IN (SELECT date FROM holidays), 'closed_day', NULL),
               if(r.category IN (11, 12) AND r.c3 <= 0, 'no_ratio', NULL),
               if(r.category IN (2, 3, 5, 7, 8, 9, 10) AND NOT (0 < r.c3 AND r.c3 <= r.c4), 'share_counts', NULL),
               if(10 + rights + bonus <= 0 OR (prev_close > 0 AND preclose <= 0), 'impossible_price', NULL)
           ]) AS rule
    FROM (
        SELECT symbol, date, category, c1, c2, c3, c4, min(seq) AS seq, count(*) AS records
        FROM corporate_actions
        GROUP BY ALL
    ) AS r
    LEFT JOIN align_actions AS priced USING (seq)
    LEFT JOIN ex_rights_preclose AS bar ON bar.symbol = priced.symbol AND bar.date = priced.bar_date
)
WHERE rule IS NOT NULL
