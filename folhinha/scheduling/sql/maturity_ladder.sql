-- uses: booked_entries, accepted_specs, business_day_index
SELECT
    calendar_id,
    CASE WHEN wait > 63 THEN 64 WHEN wait > 21 THEN 22 WHEN wait > 5 THEN 6 WHEN wait > 0 THEN 1 END
        AS from_business_day,
    count(*) AS entry_count,
    sum(cents)::BIGINT AS total_cents
FROM (
    SELECT
        calendar_id,
        cents,
        CASE
            WHEN due.E_DiaUtil = 1 THEN due.running_number
            WHEN due.next_business_day IS NOT NULL THEN due.running_number + 1
        END - now.running_number AS wait
    FROM (SELECT DISTINCT * FROM booked_entries) AS entry
    JOIN accepted_specs USING (calendar_id)
    JOIN (SELECT * RENAME (calendar_id AS unit) FROM business_day_index) AS now
        ON now.unit = calendar_id AND now.Data = today
    LEFT JOIN (SELECT * RENAME (calendar_id AS unit) FROM business_day_index) AS due
        ON due.unit = calendar_id
        AND due.Data - DATE '2020-01-01' = entry.Data - DATE '2020-01-01' + term_days
    WHERE entry.Data <= today AND entry.Data - today + term_days > 0
)
GROUP BY ALL
