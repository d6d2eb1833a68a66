-- uses: covered_entries
SELECT
    calendar_id,
    MesAnoNum,
    (DiaSemanaNum NOT IN (5, 6) AND written_day IS NULL)::INT AS written_business_day,
    E_DiaUtil AS corrected_business_day,
    count(*) AS entry_count,
    sum(cents)::BIGINT AS total_cents
FROM covered_entries
LEFT JOIN (SELECT DISTINCT written_day FROM standard_holidays) ON written_day = Data
GROUP BY ALL
