-- uses: all_holidays
SELECT * EXCLUDE (rule_kind) FROM all_holidays WHERE rule_kind = 'fixed'
