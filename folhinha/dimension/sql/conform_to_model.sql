-- uses: own_days
SELECT * EXCLUDE (today) REPLACE (
    Data::TIMESTAMP AS Data,
    E_Feriado::BIGINT AS E_Feriado,
    Ano::BIGINT AS Ano,
    Dia::BIGINT AS Dia,
    MesNum::BIGINT AS MesNum,
    MesAnoNum::BIGINT AS MesAnoNum,
    TrimestreNum::BIGINT AS TrimestreNum,
    TrimestreAnoNum::BIGINT AS TrimestreAnoNum,
    DiaSemanaNum::BIGINT AS DiaSemanaNum,
    SemanaIsoNum::BIGINT AS SemanaIsoNum,
    AnoIso::BIGINT AS AnoIso,
    SemanaAnoIsoNum::BIGINT AS SemanaAnoIsoNum,
    E_FinalSemana::BIGINT AS E_FinalSemana,
    E_DiaUtil::BIGINT AS E_DiaUtil,
    MesFiscalNum::BIGINT AS MesFiscalNum
)
FROM own_days
