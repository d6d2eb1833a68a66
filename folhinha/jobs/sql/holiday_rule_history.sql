WITH states AS (
    SELECT *, if(edit_kind = 'put', [calendar_id, month_num, day_num, rule_order], NULL) AS numbers
    FROM (
        SELECT *, 'put' AS edit_kind FROM fixed_rules
        UNION ALL BY NAME
        FROM rule_edits WHERE edit_kind IN ('put', 'drop')
    )
    QUALIFY row_number() OVER (PARTITION BY rule_id, edited_at ORDER BY edit_id DESC) = 1
),
changes AS (
    FROM states
    WINDOW in_order AS (PARTITION BY rule_id ORDER BY edited_at NULLS FIRST)
    QUALIFY numbers IS DISTINCT FROM lag(numbers) OVER in_order
        OR edit_kind = 'put' AND holiday_name IS DISTINCT FROM lag(holiday_name) OVER in_order
)
SELECT
    rule_id,
    row_number() OVER (PARTITION BY rule_id ORDER BY edited_at NULLS FIRST)::INT AS version,
    calendar_id, holiday_name, month_num, day_num, rule_order,
    edited_at AS valid_from,
    (
        SELECT min(later.edited_at)
        FROM changes AS later
        WHERE later.rule_id = put.rule_id AND coalesce(later.edited_at > put.edited_at, true)
    ) AS valid_to
FROM changes AS put
WHERE edit_kind = 'put'
