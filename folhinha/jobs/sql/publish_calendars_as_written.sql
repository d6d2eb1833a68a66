-- uses: build_calendar_as_written
SELECT * FROM build_calendar_as_written
