-- uses: booked_entries, standard_days
SELECT entry_id, Feriado, E_Feriado, E_FinalSemana, E_DiaUtil
FROM booked_entries LEFT JOIN (FROM standard_days WHERE Ano BETWEEN 1583 AND 4099) USING (Data)
