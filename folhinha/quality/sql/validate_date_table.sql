-- uses: calendar_checks
SELECT
    variant,
    check_name,
    sum(violations)::BIGINT AS violations,
    count(*) FILTER (calendar_checks.violations > 0) AS failing_calendars
FROM calendar_checks
WHERE variant <> 'own'
GROUP BY variant, check_name
