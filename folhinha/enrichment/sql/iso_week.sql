-- uses: order_days
SELECT o_orderkey, SemanaIsoNum, AnoIso
FROM orders LEFT JOIN order_days ON Data = o_orderdate::DATE
