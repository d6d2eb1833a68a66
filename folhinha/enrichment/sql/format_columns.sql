-- uses: order_days
SELECT
    o_orderkey,
    strftime(Data, '%-m/%-d/%Y') AS Data,
    COLUMNS(order_days.* EXCLUDE (Data))::VARCHAR
FROM orders LEFT JOIN order_days ON Data = o_orderdate::DATE AND Ano BETWEEN 1583 AND 4099
