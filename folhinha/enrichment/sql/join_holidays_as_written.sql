-- uses: standard_holidays
SELECT o_orderkey, Feriado
FROM orders LEFT JOIN standard_holidays ON written_day = o_orderdate::DATE
