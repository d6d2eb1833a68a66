-- uses: own_days
SELECT
    calendar_id,
    grain,
    period_key,
    period_label,
    min(Data) AS first_day,
    max(Data) AS last_day,
    count(*)::INT AS day_count,
    sum(E_DiaUtil)::INT AS business_days,
    min(Data) FILTER (E_DiaUtil = 1) AS first_business_day,
    max(Data) FILTER (E_DiaUtil = 1) AS last_business_day
FROM (
    SELECT
        *,
        unnest(['week', 'month', 'quarter', 'year', 'fiscal_year']) AS grain,
        unnest([SemanaAnoIsoNum, MesAnoNum, TrimestreAnoNum, Ano, left(AnoFiscal, 4)::INT])
            AS period_key,
        unnest([SemanaAnoIsoNome, MesAnoNome, TrimestreAnoNome, Ano::VARCHAR, AnoFiscal])
            AS period_label
    FROM own_days
)
GROUP BY ALL
