-- uses: order_days
SELECT o_orderkey, E_DiaUtil
FROM orders LEFT JOIN order_days ON Data = o_orderdate::DATE AND Ano BETWEEN 1583 AND 4099
