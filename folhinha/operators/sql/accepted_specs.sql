-- The units that get a calendar.
-- uses: check_calendar_specs
SELECT calendar_id, first_day, today, last_day, fiscal_month
FROM check_calendar_specs
WHERE accepted
