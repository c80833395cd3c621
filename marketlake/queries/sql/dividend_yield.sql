-- The cash paid in the 365 days up to each stock and fund bar.
-- uses: security_bars
SELECT b.symbol, b.date, count(a.seq) AS payments, coalesce(sum(a.c1 / 10), 0) AS cash_per_share,
       if(b.close > 0, cash_per_share / b.close, NULL) AS dividend_yield
FROM security_bars AS b
LEFT JOIN (FROM corporate_actions WHERE category = 1 AND c1 > 0) AS a
    ON a.symbol = b.symbol AND a.date BETWEEN b.date - 364 AND b.date
GROUP BY b.symbol, b.date, b.close
