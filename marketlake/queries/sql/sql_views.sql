-- The six price views, summarized by year.
-- uses: stock_bfq, stock_hfq, stock_qfq, etf_bfq, etf_hfq, etf_qfq
SELECT view_name, year(date)::INTEGER AS year, count(*) AS row_count, count(DISTINCT symbol) AS symbols,
       sum(volume)::BIGINT AS volume, min(close) AS min_close, max(close) AS max_close
FROM (
    SELECT 'v_stock_bfq' AS view_name, symbol, date, volume, close FROM stock_bfq
    UNION ALL SELECT 'v_stock_hfq' AS view_name, symbol, date, volume, close FROM stock_hfq
    UNION ALL SELECT 'v_stock_qfq' AS view_name, symbol, date, volume, close FROM stock_qfq
    UNION ALL SELECT 'v_etf_bfq' AS view_name, symbol, date, volume, close FROM etf_bfq
    UNION ALL SELECT 'v_etf_hfq' AS view_name, symbol, date, volume, close FROM etf_hfq
    UNION ALL SELECT 'v_etf_qfq' AS view_name, symbol, date, volume, close FROM etf_qfq
)
GROUP BY ALL
