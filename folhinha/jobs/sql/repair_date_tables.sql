WITH winners AS (
    FROM imported_days
    WHERE day_date IS NOT NULL AND cycle_label IS NOT NULL AND cycle_key IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY calendar_id, day_date)
)
SELECT days.calendar_id, Data, cycle_label, cycle_key, line_id, Data <> day_date AS is_filled
FROM (
    SELECT
        calendar_id,
        unnest(generate_series(min(day_date), max(day_date), INTERVAL 1 DAY))::DATE AS Data
    FROM winners
    GROUP BY calendar_id
) AS days
ASOF JOIN winners ON days.calendar_id = winners.calendar_id AND Data >= day_date
