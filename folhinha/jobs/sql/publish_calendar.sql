-- uses: standard_calendar
FROM standard_calendar ORDER BY Data
