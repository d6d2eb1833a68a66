-- uses: own_days
SELECT
    entry_id, entry.calendar_id, Data, Feriado, E_Feriado, E_DiaUtil,
    AnoFiscal, MesFiscalNum, TrimestreFiscal, MesAtual
FROM ledger_entries AS entry
LEFT JOIN own_days ON own_days.calendar_id = entry.calendar_id AND Data = booked_at::DATE
