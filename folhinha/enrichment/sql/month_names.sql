-- uses: order_days
SELECT o_orderkey, MesNome, MesNomeAbrev
FROM orders LEFT JOIN order_days ON Data = o_orderdate::DATE
