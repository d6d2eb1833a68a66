-- Every day of every accepted unit.
-- uses: accepted_specs
SELECT *, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS Data
FROM accepted_specs
