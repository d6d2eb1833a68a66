-- uses: order_days
SELECT o_orderkey, DataAtual
FROM orders LEFT JOIN order_days ON Data = o_orderdate::DATE
