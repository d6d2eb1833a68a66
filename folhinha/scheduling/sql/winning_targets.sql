-- The version of each monthly target that counts.
SELECT target_id, calendar_id, month_key AS MesAnoNum, amount_cents AS target_cents
FROM month_targets
WHERE amount_cents IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY calendar_id, month_key ORDER BY set_at DESC, target_id DESC
)
