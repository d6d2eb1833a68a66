-- uses: order_days
SELECT
    AnoFiscal,
    TrimestreFiscal,
    E_DiaUtil,
    count(*) AS order_count,
    coalesce(sum(o_totalprice), 0) AS revenue
FROM orders LEFT JOIN order_days ON Data = o_orderdate::DATE AND Ano BETWEEN 1995 AND 2001
GROUP BY ALL
