-- uses: calendar_checks
FROM calendar_checks WHERE variant <> 'corrected'
