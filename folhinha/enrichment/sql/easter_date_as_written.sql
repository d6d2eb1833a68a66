-- uses: easter_years
SELECT
    o_orderkey,
    easter_as_written AS easter,
    (o_orderdate::DATE - easter_as_written)::INT AS easter_offset
FROM orders LEFT JOIN easter_years ON Ano = year(o_orderdate)
