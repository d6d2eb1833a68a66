-- uses: order_days
SELECT o_orderkey, TrimestreAtual
FROM orders LEFT JOIN order_days ON Data = o_orderdate::DATE
