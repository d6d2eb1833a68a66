-- uses: standard_holidays
SELECT Ano, rule_order, Feriado, Data, rule_kind
FROM standard_holidays
JOIN (
    SELECT min(year(o_orderdate)) AS first_year, max(year(o_orderdate)) AS last_year
    FROM orders
    WHERE year(o_orderdate) BETWEEN 1583 AND 4099
) ON Ano BETWEEN first_year AND last_year
