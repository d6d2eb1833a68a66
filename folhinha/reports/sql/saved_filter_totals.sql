-- uses: own_days, booked_entries
WITH texts AS (
    FROM own_days
    UNPIVOT INCLUDE NULLS (filter_value FOR filter_column IN (
        Feriado, MesNome, MesNomeAbrev, MesAnoNome, TrimestreAnoNome, DiaSemanaNome,
        DiaSemanaNomeAbrev, SemanaAnoIsoNome, DataAtual, SemanaAtual, MesAtual, TrimestreAtual,
        AnoAtual, AnoFiscal, MesFiscalNome, MesFiscalNomeAbrev, TrimestreFiscal
    ))
)
SELECT
    filter_id,
    CASE
        WHEN calendar_id NOT IN (SELECT calendar_id FROM own_days) THEN 'no_calendar'
        WHEN (filter_column IN (SELECT filter_column FROM texts)) IS NOT TRUE THEN 'unknown_column'
        WHEN day_count = 0 THEN 'no_days'
        ELSE 'ok'
    END AS filter_status,
    day_count,
    entry_count,
    total_cents
FROM (
    SELECT
        filter_id,
        calendar_id,
        filter_column,
        count(DISTINCT Data)::INT AS day_count,
        count(entry_id) AS entry_count,
        coalesce(sum(cents), 0)::BIGINT AS total_cents
    FROM saved_filters
    LEFT JOIN texts USING (calendar_id, filter_column, filter_value)
    LEFT JOIN booked_entries USING (calendar_id, Data)
    GROUP BY ALL
)
