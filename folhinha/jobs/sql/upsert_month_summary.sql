-- uses: covered_entries
SELECT
    calendar_id,
    MesAnoNum,
    count(*) AS entry_count,
    sum(cents)::BIGINT AS total_cents,
    sum(cents * E_DiaUtil)::BIGINT AS business_day_cents,
    min(load_number) AS first_load,
    max(load_number) AS last_load
FROM (
    SELECT DISTINCT
        *,
        1 + (received_at >= '2024-10-01')::INT + (received_at >= '2024-11-01')::INT AS load_number
    FROM covered_entries
)
GROUP BY ALL
