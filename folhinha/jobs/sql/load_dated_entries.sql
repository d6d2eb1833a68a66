-- uses: standard_calendar
SELECT DISTINCT
    entry_id,
    CASE WHEN booked_at IS NULL THEN 'no_date' WHEN Data IS NULL THEN 'uncovered' ELSE 'loaded' END
        AS load_status,
    account_id,
    amount_cents,
    Data,
    AnoFiscal,
    MesAnoNum,
    E_DiaUtil
FROM ledger_entries LEFT JOIN standard_calendar ON Data = booked_at::DATE
