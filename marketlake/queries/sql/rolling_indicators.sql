-- Moving averages, bands and the 250-bar high of positive adjusted closes.
-- uses: derived_bars
SELECT symbol, date, adj_close,
       if(count(*) OVER bars5 = 5, avg(adj_close) OVER bars5, NULL) AS ma5,
       if(count(*) OVER bars20 = 20, avg(adj_close) OVER bars20, NULL) AS ma20,
       if(count(*) OVER bars60 = 60, avg(adj_close) OVER bars60, NULL) AS ma60,
       ma20 + 2 * stddev_samp(adj_close) OVER bars20 AS band_upper,
       ma20 - 2 * stddev_samp(adj_close) OVER bars20 AS band_lower,
       max(adj_close) OVER (PARTITION BY symbol ORDER BY date ROWS 249 PRECEDING) AS high250
FROM derived_bars
WHERE adj_close > 0
WINDOW bars5 AS (PARTITION BY symbol ORDER BY date ROWS 4 PRECEDING),
       bars20 AS (PARTITION BY symbol ORDER BY date ROWS 19 PRECEDING),
       bars60 AS (PARTITION BY symbol ORDER BY date ROWS 59 PRECEDING)
