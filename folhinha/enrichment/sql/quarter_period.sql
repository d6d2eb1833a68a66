-- uses: order_days
SELECT o_orderkey, TrimestreNum, TrimestreAnoNum, TrimestreAnoNome
FROM orders LEFT JOIN order_days ON Data = o_orderdate::DATE
