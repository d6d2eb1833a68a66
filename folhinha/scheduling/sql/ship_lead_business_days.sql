-- uses: order_days
WITH days AS (
    SELECT Data, AnoFiscal, sum(E_DiaUtil) OVER (ORDER BY Data) AS so_far
    FROM order_days
    WHERE Ano BETWEEN 1995 AND 2001
)
SELECT
    ordered.AnoFiscal,
    o_orderpriority,
    count(*) AS line_count,
    count(*) FILTER (shipped.Data < ordered.Data) AS early_count,
    avg(shipped.so_far - ordered.so_far) FILTER (shipped.Data >= ordered.Data) AS mean_lead,
    max(shipped.so_far - ordered.so_far) FILTER (shipped.Data >= ordered.Data)::INT AS max_lead
FROM lineitem
JOIN orders ON o_orderkey = l_orderkey
JOIN days AS ordered ON ordered.Data = o_orderdate::DATE
JOIN days AS shipped ON shipped.Data = l_shipdate::DATE
GROUP BY ALL
