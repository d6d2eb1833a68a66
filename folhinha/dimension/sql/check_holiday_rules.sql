-- uses: rule_statuses
SELECT
    rule_kind,
    rule_id,
    calendar_id,
    rule_status,
    CASE
        WHEN is_valid THEN NULL
        WHEN coalesce(replace(holiday_name, ' ', ''), '') = ''
            THEN 'holiday_name is missing or blank'
        WHEN rule_kind = 'fixed' THEN 'month_num and day_num make no date'
        ELSE 'offset_days is not -365 to 365'
    END AS problem
FROM rule_statuses
WHERE rule_set = 'stored'
