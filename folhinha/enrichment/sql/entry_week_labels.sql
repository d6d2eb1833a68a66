-- uses: booked_entries, standard_days
SELECT
    entry_id, DiaSemanaNum, DiaSemanaNome, DiaSemanaNomeAbrev,
    SemanaIsoNum, AnoIso, SemanaAnoIsoNum, SemanaAnoIsoNome
FROM booked_entries LEFT JOIN standard_days USING (Data)
