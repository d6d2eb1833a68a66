-- uses: winning_targets, own_entries
SELECT
    calendar_id,
    MesAnoNum,
    target_cents,
    coalesce(cents, 0)::BIGINT AS actual_cents,
    actual_cents / nullif(target_cents, 0) AS attainment,
    sum(coalesce(target_cents, 0)) OVER year_so_far::BIGINT AS fiscal_target_cents,
    sum(actual_cents) OVER year_so_far::BIGINT AS fiscal_actual_cents
FROM (SELECT DISTINCT calendar_id, MesAnoNum, AnoFiscal FROM own_days)
LEFT JOIN winning_targets USING (calendar_id, MesAnoNum)
LEFT JOIN (
    SELECT calendar_id, MesAnoNum, sum(cents) AS cents FROM own_entries GROUP BY ALL
) USING (calendar_id, MesAnoNum)
WHERE target_cents IS NOT NULL OR cents IS NOT NULL
WINDOW year_so_far AS (PARTITION BY calendar_id, AnoFiscal ORDER BY MesAnoNum)
