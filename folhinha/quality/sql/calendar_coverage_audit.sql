-- uses: booked_entries, check_calendar_specs
SELECT
    calendar_id,
    CASE
        WHEN accepted IS NULL THEN 'no_spec'
        WHEN NOT accepted THEN 'rejected_spec'
        WHEN Data IS NULL THEN 'no_date'
        WHEN Data < first_day THEN 'before'
        WHEN Data > last_day THEN 'after'
        ELSE 'covered'
    END AS coverage,
    count(*) AS entry_count,
    sum(cents)::BIGINT AS total_cents,
    min(Data) AS earliest_day,
    max(Data) AS latest_day,
    count(DISTINCT Data)::INT AS distinct_days
FROM booked_entries LEFT JOIN check_calendar_specs USING (calendar_id)
GROUP BY ALL
