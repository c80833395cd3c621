-- The stocks and funds with daily bars.
-- uses: symbol_classes
SELECT * FROM symbol_classes WHERE class IN ('stock', 'etf')
