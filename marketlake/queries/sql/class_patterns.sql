-- How the symbols of each class start.
SELECT *
FROM (
    VALUES ('stock', '^(sh(600|601|603|605|688|689)|sz(000|001|002|003|300|301|302)|bj(43|83|87|88|920))'),
           ('etf', '^(sh(50|51|52|53|56|58)|sz(15|16|18))'),
           ('bstock', '^(sh900|sz20)'),
           ('index', '^(sh000|sz399|bj899)'),
           ('block', '^sh(880|881)')
) AS patterns(class, pattern)
