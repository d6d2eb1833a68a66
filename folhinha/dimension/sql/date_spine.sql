SELECT range_id, calendar_id, start_date + (day_index - 1) AS Data, day_index
FROM (
    SELECT *, unnest(generate_series(1, end_date - start_date + 1))::INT AS day_index
    FROM date_ranges
)
