-- uses: own_entries
SELECT
    calendar_id,
    CASE
        WHEN AnoFiscal IS NULL THEN 'unit'
        WHEN TrimestreFiscal IS NULL THEN 'year'
        WHEN MesFiscalNum IS NULL THEN 'quarter'
        ELSE 'month'
    END AS grain,
    AnoFiscal,
    TrimestreFiscal,
    MesFiscalNum,
    count(*) AS entry_count,
    sum(cents)::BIGINT AS total_cents,
    count(DISTINCT account_id) AS account_count
FROM own_entries
GROUP BY calendar_id, ROLLUP (AnoFiscal, TrimestreFiscal, MesFiscalNum)
