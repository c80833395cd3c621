-- Each moving-average rule's trades and growth per stock and year, and whether the year before had chosen it.
-- uses: stock_hfq
WITH closes AS (
    SELECT symbol, date, close,
           list(round(close * 100)::HUGEINT) OVER (PARTITION BY symbol ORDER BY date ROWS 249 PRECEDING) AS cents
    FROM stock_hfq
    WHERE close > 0 AND volume > 0
), signals AS (
    SELECT symbol, date, close, fast, slow,
           len(cents) >= slow AND list_sum(cents[-fast:]) * slow > list_sum(cents[-slow:]) * fast AS signal
    FROM closes, (VALUES (5), (10), (20)) f(fast), (VALUES (30), (60), (120), (250)) s(slow)
), holdings AS (
    SELECT *, lag(signal, 1, false) OVER bars AS held_after, lag(signal, 2, false) OVER bars AS held_before,
           close / lag(close) OVER bars AS move
    FROM signals
    WINDOW bars AS (PARTITION BY symbol, fast, slow ORDER BY date)
), years AS (
    SELECT symbol, fast, slow, year(date)::INTEGER AS year,
           count(*) FILTER (held_after != held_before) AS trades, count(*) FILTER (held_before) AS days_held,
           product(if(held_before, move, 1) * if(held_after != held_before, 0.999, 1)) AS growth
    FROM holdings
    GROUP BY ALL
)
SELECT *, coalesce([fast, slow] = (
    SELECT [earlier.fast, earlier.slow]
    FROM years earlier
    WHERE earlier.symbol = years.symbol AND earlier.year < years.year
    ORDER BY earlier.year DESC, round(earlier.growth, 9) DESC, earlier.fast, earlier.slow
    LIMIT 1
), false) AS chosen
FROM years
