-- Each unit as published, with its edited rules, and as refreshed for its latest run.
-- uses: accepted_specs
SELECT 'own' AS variant, 'stored' AS rule_set, * FROM accepted_specs
UNION ALL
SELECT 'edited', 'edited', * FROM accepted_specs
UNION ALL
SELECT
    'refreshed',
    'stored',
    calendar_id,
    first_day,
    greatest(today, run_day),
    make_date(year(greatest(today, run_day)) + year(last_day) - year(today), 12, 31),
    fiscal_month
FROM accepted_specs
LEFT JOIN (
    SELECT calendar_id, max(run_at)::DATE AS run_day
    FROM refresh_runs
    WHERE year(run_at) <= 2199
    GROUP BY calendar_id
) USING (calendar_id)
