-- uses: order_days
SELECT o_orderkey, SemanaAnoIsoNum, SemanaAnoIsoNome
FROM orders LEFT JOIN order_days ON Data = o_orderdate::DATE
