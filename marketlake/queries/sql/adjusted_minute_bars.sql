-- Stock and fund minute bars times the forward factor of their day.
-- uses: final_minute_bars, adjust_factors, latest_factor
SELECT symbol, open * qfq_factor AS open, high * qfq_factor AS high, low * qfq_factor AS low,
       close * qfq_factor AS close, amount, volume, datetime, qfq_factor
FROM (
    SELECT m.*, coalesce(f.hfq_factor, 1) / nullif(coalesce(l.latest_factor, 1), 0) AS qfq_factor
    FROM final_minute_bars AS m
    ASOF LEFT JOIN adjust_factors AS f ON m.symbol = f.symbol AND m.datetime::DATE >= f.date
    LEFT JOIN latest_factor AS l ON l.symbol = m.symbol
)
WHERE regexp_matches(symbol, '^(sh(600|601|603|605|688|689)|sz(000|001|002|003|300|301|302)|bj(43|83|87|88|920))')
   OR regexp_matches(symbol, '^(sh(50|51|52|53|56|58)|sz(15|16|18))')
