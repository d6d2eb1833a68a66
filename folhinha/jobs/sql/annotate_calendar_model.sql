-- uses: publish_own_calendars
SELECT
    column_name,
    place::INT AS position,
    CASE
        WHEN column_name LIKE 'Ano%' THEN 'Ano'
        WHEN column_name LIKE 'D%' THEN 'Dia'
        WHEN column_name LIKE 'Mes%' THEN 'Meses'
        WHEN column_name LIKE 'Semana%' THEN 'Semanas'
        WHEN column_name LIKE 'Trimestre%' THEN 'Trimestres'
        ELSE 'Dias Úteis / Feriados'
    END AS folder,
    CASE
        WHEN column_name LIKE '%Nome%' THEN regexp_replace(column_name, 'Nome.*', 'Num')
        WHEN column_name IN ('AnoAtual', 'DataAtual') THEN replace(column_name, 'Atual', '')
        WHEN column_name = 'SemanaAtual' THEN 'SemanaAnoIsoNum'
        WHEN column_name LIKE '%Atual' THEN replace(column_name, 'Atual', 'AnoNum')
    END AS sort_by,
    'none' AS summarize_by,
    CASE
        WHEN column_name = 'Data' THEN 'Short Date'
        WHEN regexp_full_match(column_name, 'E_.*|.*Num|Ano|AnoIso|Dia') THEN '0'
    END AS format,
    column_name = 'Data' AS is_key,
    coalesce(counted, 0) AS distinct_values
FROM unnest([
        'Data', 'Feriado', 'E_Feriado', 'Ano', 'Dia', 'MesNum', 'MesNome', 'MesNomeAbrev',
        'MesAnoNome', 'MesAnoNum', 'TrimestreNum', 'TrimestreAnoNum', 'TrimestreAnoNome',
        'DiaSemanaNum', 'DiaSemanaNome', 'DiaSemanaNomeAbrev', 'SemanaIsoNum', 'AnoIso',
        'SemanaAnoIsoNum', 'SemanaAnoIsoNome', 'E_FinalSemana', 'E_DiaUtil', 'DataAtual',
        'SemanaAtual', 'MesAtual', 'TrimestreAtual', 'AnoAtual', 'AnoFiscal', 'MesFiscalNum',
        'MesFiscalNome', 'MesFiscalNomeAbrev', 'TrimestreFiscal'
    ]) WITH ORDINALITY AS listed(column_name, place)
LEFT JOIN (
    UNPIVOT (SELECT count(DISTINCT COLUMNS(*)) FROM publish_own_calendars)
    ON COLUMNS(*) INTO NAME column_name VALUE counted
) USING (column_name)
