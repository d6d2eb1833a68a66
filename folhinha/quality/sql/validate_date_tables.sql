UNPIVOT (
    SELECT
        calendar_id,
        count(*) - count(day_date) AS null_key,
        count(day_date) - count(DISTINCT day_date) AS duplicate_key,
        coalesce(max(day_date) - min(day_date) + 1, 0) - count(DISTINCT day_date) AS missing_day,
        count(DISTINCT cycle_label) FILTER (label_keys > 1) AS ambiguous_label
    FROM (
        SELECT
            *, count(DISTINCT cycle_key) OVER (PARTITION BY calendar_id, cycle_label) AS label_keys
        FROM imported_days
    )
    GROUP BY calendar_id
) ON COLUMNS(* EXCLUDE (calendar_id)) INTO NAME check_name VALUE violations
