-- The ticks with a positive price and volume, once per seq.
SELECT DISTINCT ON (seq) symbol, ts, ts::DATE AS date, seq, price, volume
FROM ticks
WHERE price > 0 AND volume > 0
