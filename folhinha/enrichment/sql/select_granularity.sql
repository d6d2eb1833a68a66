-- uses: standard_calendar
SELECT
    events.*, Data, Feriado, E_Feriado, SemanaIsoNum, SemanaAnoIsoNum, SemanaAnoIsoNome,
    E_FinalSemana, E_DiaUtil, SemanaAtual
FROM events LEFT JOIN standard_calendar ON Data = ts::DATE
