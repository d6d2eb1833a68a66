-- The status of every rule, in the stored rule set and in the one with all edits applied.
-- uses: merge_rule_edits
SELECT
    *,
    CASE
        WHEN NOT is_valid THEN 'invalid'
        WHEN 1 = row_number() OVER (
            PARTITION BY rule_set, calendar_id, holiday_name, is_valid
            ORDER BY rule_kind = 'movable' DESC, rule_order DESC, rule_id DESC
        ) THEN 'effective'
        ELSE 'replaced'
    END AS rule_status
FROM (
    SELECT
        *,
        coalesce(
            replace(holiday_name, ' ', '') <> '' AND (
                offset_days BETWEEN -365 AND 365
                OR day_num BETWEEN 1
                    AND [31, 29, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31][greatest(month_num, 0)]
            ),
            false
        ) AS is_valid
    FROM (
        SELECT 'stored' AS rule_set, 'fixed' AS rule_kind, * FROM fixed_rules
        UNION ALL BY NAME
        SELECT 'edited' AS rule_set, 'fixed' AS rule_kind, * FROM merge_rule_edits
        UNION ALL BY NAME
        SELECT unnest(['stored', 'edited']) AS rule_set, 'movable' AS rule_kind, *
        FROM movable_rules
    )
)
