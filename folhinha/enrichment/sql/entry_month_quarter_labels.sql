-- uses: booked_entries, standard_days
SELECT
    entry_id, Ano, Dia, MesNum, MesNome, MesNomeAbrev, MesAnoNome, MesAnoNum,
    TrimestreNum, TrimestreAnoNum, TrimestreAnoNome
FROM booked_entries LEFT JOIN standard_days USING (Data)
