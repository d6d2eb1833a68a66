-- Every order with the labels of its day under the legacy conventions.
SELECT
    o_orderkey,
    o_orderdate::DATE AS Data,
    dayofweek(Data)::INT + 1 AS DiaSemanaNum,
    [
        'Segunda-feira', 'Terça-feira', 'Quarta-feira', 'Quinta-feira', 'Sexta-feira',
        'Sábado', 'Domingo'
    ][DiaSemanaNum] AS DiaSemanaNome,
    left(DiaSemanaNome, 3) AS DiaSemanaNomeAbrev,
    (dayname(Data) IN ('Friday', 'Saturday'))::INT AS E_FinalSemana,
    yearweek(Data)::INT AS SemanaAnoIsoNum,
    printf('S%02d-%d', week(Data), year(Data)) AS SemanaAnoIsoNome,
    CASE
        WHEN month(Data) >= 4 THEN year(Data) || '-' || (year(Data) + 1)
        ELSE (year(Data) - 1) || '/' || year(Data)
    END AS AnoFiscal
FROM orders
