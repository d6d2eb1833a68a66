-- uses: booked_entries, standard_days
SELECT
    entry_id,
    if(Data = as_of::DATE, 'Data atual', Data::VARCHAR) AS DataAtual,
    if(yearweek(Data) = yearweek(as_of), 'Semana atual', SemanaAnoIsoNome) AS SemanaAtual,
    if(last_day(Data) = last_day(as_of), 'Mês atual', MesAnoNome) AS MesAtual,
    if(Ano = year(as_of) AND TrimestreNum = quarter(as_of), 'Trimestre atual', TrimestreAnoNome)
        AS TrimestreAtual,
    if(Ano = year(as_of), 'Ano atual', Ano::VARCHAR) AS AnoAtual
FROM booked_entries
LEFT JOIN standard_days USING (Data)
LEFT JOIN calendar_specs USING (calendar_id)
