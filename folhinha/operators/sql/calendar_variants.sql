-- All 32 columns of every kind of calendar, told apart by variant.
-- uses: day_labels, unit_days, unit_holidays
SELECT
    variant,
    calendar_id,
    today,
    Data,
    Feriado,
    (Feriado IS NOT NULL)::INT AS E_Feriado,
    Ano, Dia, MesNum, MesNome, MesNomeAbrev, MesAnoNome, MesAnoNum,
    TrimestreNum, TrimestreAnoNum, TrimestreAnoNome,
    if(variant IN ('as_written', 'rerun'), next_weekday, iso_weekday) AS DiaSemanaNum,
    if(variant IN ('as_written', 'rerun'), next_weekday_name, iso_weekday_name) AS DiaSemanaNome,
    left(DiaSemanaNome, 3) AS DiaSemanaNomeAbrev,
    SemanaIsoNum, AnoIso, SemanaAnoIsoNum,
    printf('S%02d-%d', SemanaIsoNum, if(variant IN ('as_written', 'rerun'), Ano, AnoIso))
        AS SemanaAnoIsoNome,
    (DiaSemanaNum > 5)::INT AS E_FinalSemana,
    (Feriado IS NULL AND DiaSemanaNum <= 5)::INT AS E_DiaUtil,
    if(Data = today, 'Data atual', Data::VARCHAR) AS DataAtual,
    if(yearweek(Data) = yearweek(today), 'Semana atual', SemanaAnoIsoNome) AS SemanaAtual,
    if(last_day(Data) = last_day(today), 'Mês atual', MesAnoNome) AS MesAtual,
    if(
        date_trunc('quarter', Data) = date_trunc('quarter', today),
        'Trimestre atual',
        TrimestreAnoNome
    ) AS TrimestreAtual,
    if(Ano = year(today), 'Ano atual', Ano::VARCHAR) AS AnoAtual,
    CASE
        WHEN fiscal_month = 1 AND variant NOT IN ('as_written', 'rerun') THEN Ano::VARCHAR
        WHEN MesNum >= fiscal_month THEN Ano || '-' || (Ano + 1)
        ELSE (Ano - 1) || if(variant IN ('as_written', 'rerun'), '/', '-') || Ano
    END AS AnoFiscal,
    (MesNum - fiscal_month + 12) % 12 + 1 AS MesFiscalNum,
    MesNome AS MesFiscalNome,
    MesNomeAbrev AS MesFiscalNomeAbrev,
    'T' || ((MesFiscalNum + 2) // 3) AS TrimestreFiscal
FROM (
    SELECT variant, calendar_id, today, fiscal_month, Data, Feriado
    FROM (
        SELECT *, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS Data
        FROM unit_versions
    )
    LEFT JOIN (
        SELECT
            variant,
            calendar_id,
            Data,
            string_agg(Feriado, ' / ' ORDER BY rule_kind = 'movable', rule_order, rule_id)
                AS Feriado
        FROM unit_holidays
        GROUP BY ALL
    ) USING (variant, calendar_id, Data)
    UNION ALL
    SELECT 'as_written', calendar_id, today, fiscal_month, unit_days.Data, Feriado
    FROM unit_days LEFT JOIN standard_holidays ON unit_days.Data = written_day
    UNION ALL
    SELECT 'rerun', calendar_id, today, fiscal_month, rerun_day, Feriado
    FROM (
        SELECT *, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS rerun_day
        FROM unit_versions
        WHERE variant = 'refreshed'
    )
    LEFT JOIN standard_holidays ON rerun_day = written_day
    UNION ALL
    SELECT 'corrected', calendar_id, today, fiscal_month, Data, standard_holiday
    FROM unit_days JOIN day_labels USING (Data)
    UNION ALL
    SELECT 'standard', NULL, DATE '2024-10-15', 4, Data, standard_holiday FROM day_labels
    UNION ALL
    SELECT 'orders', NULL, DATE '1998-06-15', 4, Data, standard_holiday FROM day_labels
)
JOIN day_labels USING (Data)
LEFT JOIN (
    SELECT Data - 1 AS Data, iso_weekday AS next_weekday, iso_weekday_name AS next_weekday_name
    FROM day_labels
) USING (Data)
