-- The verdict on each spec, and the span of each accepted one.
SELECT
    calendar_id,
    problem IS NULL AS accepted,
    problem,
    if(accepted, start_day, NULL) AS first_day,
    if(accepted, as_of::DATE, NULL) AS today,
    make_date(year(today) + horizon, 12, 31) AS last_day,
    if(accepted, start_month, NULL) AS fiscal_month,
    (last_day - first_day + 1)::INT AS day_count
FROM (
    SELECT
        *,
        coalesce(start_date, '2020-01-01') AS start_text,
        if(regexp_full_match(start_text, '\d{4}-\d\d-\d\d'), try_cast(start_text AS DATE), NULL)
            AS start_day,
        coalesce(future_years, 5) AS horizon,
        coalesce(fiscal_start_month, 4) AS start_month,
        CASE
            WHEN (year(start_day) BETWEEN 1900 AND 2199) IS NOT TRUE
                THEN 'start_date is not a yyyy-MM-dd date of the years 1900 to 2199'
            WHEN (year(as_of) BETWEEN 1900 AND 2199) IS NOT TRUE
                THEN 'as_of is missing or outside the years 1900 to 2199'
            WHEN horizon NOT BETWEEN 0 AND 100 THEN 'future_years is not 0 to 100'
            WHEN start_month NOT BETWEEN 1 AND 12 THEN 'fiscal_start_month is not 1 to 12'
            WHEN year(start_day) > year(as_of) + horizon THEN 'start_date is after the last day'
        END AS problem
    FROM calendar_specs
)
