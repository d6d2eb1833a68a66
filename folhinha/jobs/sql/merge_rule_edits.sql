WITH last_edits AS (
    FROM rule_edits
    WHERE edit_kind IN ('put', 'drop')
    QUALIFY row_number() OVER (PARTITION BY rule_id ORDER BY edited_at DESC, edit_id DESC) = 1
)
SELECT *, 'kept' AS origin FROM fixed_rules ANTI JOIN last_edits USING (rule_id)
UNION ALL
SELECT
    rule_id, calendar_id, holiday_name, month_num, day_num, rule_order,
    if(rule_id IN (SELECT rule_id FROM fixed_rules), 'updated', 'inserted')
FROM last_edits
WHERE edit_kind = 'put'
