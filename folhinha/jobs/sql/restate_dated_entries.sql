-- uses: calendar_variants
SELECT
    entry_id,
    entry.calendar_id,
    amount_cents,
    Data,
    AnoFiscal,
    max(Feriado) FILTER (variant = 'edited') AS Feriado,
    max(E_Feriado) FILTER (variant = 'edited') AS E_Feriado,
    max(E_DiaUtil) FILTER (variant = 'edited') AS E_DiaUtil,
    count(DISTINCT coalesce(days.Feriado, '')) > 1 AS restated
FROM ledger_entries AS entry
LEFT JOIN (FROM calendar_variants WHERE variant IN ('own', 'edited')) AS days
    ON days.calendar_id = entry.calendar_id AND Data = booked_at::DATE
GROUP BY entry_id, entry.calendar_id, amount_cents, Data, AnoFiscal
