-- uses: standard_calendar
SELECT entry_id, standard_calendar.*
FROM ledger_entries LEFT JOIN standard_calendar ON Data = booked_at::DATE
