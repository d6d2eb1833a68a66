-- All 17 checks on each of the three calendars of every unit.
-- uses: sorted_labels
FROM (
    UNPIVOT (
        SELECT
            variant,
            calendar_id,
            count(*) - count(Data) AS null_key,
            count(Data) - count(DISTINCT Data) AS duplicate_key,
            max(Data) - min(Data) + 1 - count(DISTINCT Data) AS missing_day
        FROM calendar_variants
        WHERE variant IN ('own', 'corrected', 'as_written')
        GROUP BY ALL
    ) ON null_key, duplicate_key, missing_day INTO NAME check_name VALUE violations
)
UNION ALL
SELECT variant, calendar_id, label_column, count(*) FILTER (sort_values > 1)
FROM (
    SELECT variant, calendar_id, label_column, label, count(DISTINCT sort_value) AS sort_values
    FROM (
        SELECT variant, calendar_id, unnest(labels, recursive := true)
        FROM sorted_labels
        WHERE variant IN ('own', 'corrected', 'as_written')
    )
    GROUP BY ALL
)
GROUP BY ALL
