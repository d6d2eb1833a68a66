-- uses: build_calendar
FROM build_calendar
