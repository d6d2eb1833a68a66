-- uses: easter_years
SELECT o_orderkey, easter, (o_orderdate::DATE - easter)::INT AS easter_offset
FROM orders LEFT JOIN easter_years ON Ano = year(o_orderdate)
