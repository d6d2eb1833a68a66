-- uses: unit_versions
SELECT
    calendar_id,
    count(DISTINCT run_id) AS run_count,
    today,
    last_day,
    yearweek(today)::INT AS SemanaAnoIsoNum,
    (year(today) * 100 + month(today))::INT AS MesAnoNum,
    (year(today) * 100 + quarter(today))::INT AS TrimestreAnoNum
FROM unit_versions JOIN refresh_runs USING (calendar_id)
WHERE variant = 'refreshed' AND year(run_at) <= 2199
GROUP BY ALL
