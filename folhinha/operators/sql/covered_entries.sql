-- The entries that lie in the standard calendar, with its columns.
-- uses: booked_entries, standard_calendar
SELECT
    *,
    CASE WHEN E_Feriado = 1 THEN 'holiday' WHEN E_FinalSemana = 1 THEN 'weekend' ELSE 'business' END
        AS day_kind
FROM booked_entries JOIN standard_calendar USING (Data)
