-- uses: own_entries
SELECT
    calendar_id,
    Data,
    sum(cents)::BIGINT AS day_cents,
    sum(day_cents) OVER (PARTITION BY calendar_id, SemanaAnoIsoNum ORDER BY Data)::BIGINT
        AS week_cents,
    sum(day_cents) OVER (PARTITION BY calendar_id, MesAnoNum ORDER BY Data)::BIGINT AS month_cents,
    sum(day_cents) OVER (PARTITION BY calendar_id, TrimestreAnoNum ORDER BY Data)::BIGINT
        AS quarter_cents,
    sum(day_cents) OVER (PARTITION BY calendar_id, Ano ORDER BY Data)::BIGINT AS year_cents,
    sum(day_cents) OVER (PARTITION BY calendar_id, AnoFiscal ORDER BY Data)::BIGINT
        AS fiscal_year_cents
FROM own_entries
GROUP BY calendar_id, Data, SemanaAnoIsoNum, MesAnoNum, TrimestreAnoNum, Ano, AnoFiscal
