-- Each symbol in the price views, before and after their definitions are brought up to date.
-- uses: stock_bfq, stock_hfq, stock_qfq, etf_bfq, etf_hfq, etf_qfq
SELECT stage, view_name, symbol, column_count, count(*) AS row_count,
       first(close ORDER BY date) AS first_close, last(close ORDER BY date) AS last_close
FROM (
    SELECT 'before', unnest(['v_stock_bfq', 'v_stock_hfq', 'v_stock_qfq']), 3, symbol, date, close FROM stock_bfq
    UNION ALL SELECT 'before', 'v_etf_qfq', 3, symbol, date, close FROM etf_bfq
    UNION ALL SELECT unnest(['before', 'after']), 'v_etf_bfq', 16, symbol, date, close FROM etf_bfq
    UNION ALL SELECT 'after', 'v_etf_hfq', 15, symbol, date, close FROM etf_hfq
    UNION ALL SELECT 'after', 'v_etf_qfq', 15, symbol, date, close FROM etf_qfq
    UNION ALL SELECT 'after', 'v_stock_bfq', 16, symbol, date, close FROM stock_bfq
    UNION ALL SELECT 'after', 'v_stock_hfq', 15, symbol, date, close FROM stock_hfq
    UNION ALL SELECT 'after', 'v_stock_qfq', 15, symbol, date, close FROM stock_qfq
) AS served (stage, view_name, column_count, symbol, date, close)
GROUP BY ALL
