-- uses: own_days
SELECT DISTINCT
    entry_id, entry.calendar_id, amount_cents, Data, Feriado, E_DiaUtil, AnoFiscal, TrimestreFiscal
FROM ledger_entries AS entry
LEFT JOIN own_days ON own_days.calendar_id = entry.calendar_id AND Data = booked_at::DATE
