-- Every price action with its symbol's first bar on or after it.
SELECT a.seq, a.category, a.symbol, a.date, a.c1, a.c2, a.c3, a.c4, b.date AS bar_date
FROM corporate_actions AS a
ASOF LEFT JOIN (SELECT DISTINCT symbol, date FROM daily_bars) AS b ON a.symbol = b.symbol AND a.date <= b.date
WHERE a.category = 1 OR (a.category = 11 AND a.c3 > 0)
