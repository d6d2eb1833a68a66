-- uses: build_calendar
FROM build_calendar ORDER BY Data
