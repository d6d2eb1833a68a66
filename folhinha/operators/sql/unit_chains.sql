-- Every unit with every member of its chain of parents, followed one link at a time.
WITH RECURSIVE chain AS (
    SELECT calendar_id, calendar_id AS ancestor_id, parent_id, [calendar_id] AS seen
    FROM calendar_specs
    UNION ALL
    SELECT chain.calendar_id, parent.calendar_id, parent.parent_id, seen || [parent.calendar_id]
    FROM chain JOIN calendar_specs AS parent ON parent.calendar_id = chain.parent_id
    WHERE NOT list_contains(seen, parent.calendar_id)
)
SELECT calendar_id, ancestor_id, len(seen)::INT - 1 AS depth FROM chain
