-- A run so late that month labels would repeat is refused.
-- uses: standard_days
SELECT * EXCLUDE (today) REPLACE (
    if(Data = today, 'Data atual', Data::VARCHAR) AS DataAtual,
    if(yearweek(Data) = yearweek(today), 'Semana atual', SemanaAnoIsoNome) AS SemanaAtual,
    if(last_day(Data) = last_day(today), 'Mês atual', MesAnoNome) AS MesAtual,
    if(Ano = year(today) AND TrimestreNum = quarter(today), 'Trimestre atual', TrimestreAnoNome)
        AS TrimestreAtual,
    if(Ano = year(today), 'Ano atual', Ano::VARCHAR) AS AnoAtual
)
FROM standard_days
JOIN (
    SELECT greatest(max(run_at)::DATE, DATE '2024-10-15') AS today
    FROM refresh_runs
    WHERE calendar_id IS NULL AND year(run_at) < 2115
) ON Ano BETWEEN 2020 AND year(today) + 5
