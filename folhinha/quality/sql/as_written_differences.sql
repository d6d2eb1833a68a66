-- uses: calendar_variants
SELECT
    calendar_id,
    old.Ano,
    count(DISTINCT Data)::INT AS day_count,
    count(DISTINCT Data) FILTER (old.E_FinalSemana <> new.E_FinalSemana)::INT AS weekend_diffs,
    count(DISTINCT Data) FILTER (old.E_Feriado <> new.E_Feriado)::INT AS holiday_diffs,
    count(DISTINCT Data) FILTER (old.E_DiaUtil <> new.E_DiaUtil)::INT AS business_day_diffs,
    count(DISTINCT Data) FILTER (old.SemanaAnoIsoNome <> new.SemanaAnoIsoNome)::INT
        AS week_label_diffs,
    count(DISTINCT Data) FILTER (old.AnoFiscal <> new.AnoFiscal)::INT AS fiscal_label_diffs,
    (count(*) - count(DISTINCT Data))::INT AS extra_rows
FROM calendar_variants AS old JOIN calendar_variants AS new USING (calendar_id, Data)
WHERE old.variant = 'as_written' AND new.variant = 'corrected'
GROUP BY ALL
