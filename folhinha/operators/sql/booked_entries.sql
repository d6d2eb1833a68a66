-- Ledger entries with their booking day, and with 0 for a missing amount.
SELECT *, booked_at::DATE AS Data, coalesce(amount_cents, 0) AS cents FROM ledger_entries
