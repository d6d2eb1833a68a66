-- uses: business_day_index, booked_entries
SELECT
    *,
    current_cents::DOUBLE * month_days / nullif(elapsed_days, 0) AS projected_cents
FROM (
    SELECT
        spec.calendar_id,
        today,
        now.month_number AS elapsed_days,
        now.month_number + now.month_remaining AS month_days,
        sum(if(entry.Data BETWEEN date_trunc('month', today) AND today, cents, 0))::BIGINT
            AS current_cents,
        sum(if(
            date_diff('month', entry.Data, today) = 1 AND entry.month_number <= now.month_number,
            cents,
            0
        ))::BIGINT AS previous_cents
    FROM accepted_specs AS spec
    JOIN business_day_index AS now ON now.calendar_id = spec.calendar_id AND now.Data = today
    LEFT JOIN (FROM booked_entries JOIN business_day_index USING (calendar_id, Data)) AS entry
        ON entry.calendar_id = spec.calendar_id
    GROUP BY ALL
)
