-- uses: unit_chains, rule_statuses
SELECT
    chains.calendar_id, holiday_name, ancestor_id AS source_calendar_id, depth, rule_kind, rule_id
FROM unit_chains AS chains JOIN rule_statuses AS rules ON rules.calendar_id = ancestor_id
WHERE rule_set = 'stored' AND rule_status = 'effective'
QUALIFY depth = min(depth) OVER (PARTITION BY chains.calendar_id, holiday_name)
