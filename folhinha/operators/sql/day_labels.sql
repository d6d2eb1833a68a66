-- What depends on the day alone, for every day that a calendar or a fact can have.
-- uses: standard_holidays
SELECT
    Data,
    standard_holiday,
    year(Data)::INT AS Ano,
    day(Data)::INT AS Dia,
    month(Data)::INT AS MesNum,
    [
        'Janeiro', 'Fevereiro', 'Março', 'Abril', 'Maio', 'Junho',
        'Julho', 'Agosto', 'Setembro', 'Outubro', 'Novembro', 'Dezembro'
    ][MesNum] AS MesNome,
    left(MesNome, 3) AS MesNomeAbrev,
    MesNomeAbrev || '/' || strftime(Data, '%y') AS MesAnoNome,
    Ano * 100 + MesNum AS MesAnoNum,
    quarter(Data)::INT AS TrimestreNum,
    Ano * 100 + TrimestreNum AS TrimestreAnoNum,
    'T' || TrimestreNum || '-' || Ano AS TrimestreAnoNome,
    week(Data)::INT AS SemanaIsoNum,
    isoyear(Data)::INT AS AnoIso,
    AnoIso * 100 + SemanaIsoNum AS SemanaAnoIsoNum,
    isodow(Data)::INT AS iso_weekday,
    [
        'Segunda-feira', 'Terça-feira', 'Quarta-feira', 'Quinta-feira', 'Sexta-feira',
        'Sábado', 'Domingo'
    ][iso_weekday] AS iso_weekday_name,
    printf('S%02d-%d', SemanaIsoNum, AnoIso) AS iso_week_label
FROM (
    SELECT range::DATE AS Data FROM range(DATE '1900-01-01', DATE '2300-01-02', INTERVAL 1 DAY)
    UNION SELECT booked_at::DATE FROM ledger_entries WHERE booked_at IS NOT NULL
    UNION SELECT o_orderdate::DATE FROM orders WHERE o_orderdate IS NOT NULL
)
LEFT JOIN (
    SELECT Data, string_agg(Feriado, ' / ' ORDER BY rule_order) AS standard_holiday
    FROM standard_holidays
    GROUP BY Data
) USING (Data)
