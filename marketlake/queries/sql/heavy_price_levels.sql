-- The prices with at least 2 percent of a symbol's trades.
-- uses: valid_trades
SELECT symbol, price, count(*) AS estimate, (sum(count(*)) OVER (PARTITION BY symbol))::BIGINT AS symbol_trades
FROM valid_trades
GROUP BY symbol, price
QUALIFY estimate * 50 >= symbol_trades
