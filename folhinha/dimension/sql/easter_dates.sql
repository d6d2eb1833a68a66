-- uses: easter_years
SELECT Ano, easter, easter_as_written, (easter_as_written - easter)::INT AS days_late
FROM easter_years
JOIN (
    SELECT min(year(booked_at)) AS first_year, max(year(booked_at)) AS last_year
    FROM ledger_entries
    WHERE year(booked_at) BETWEEN 1583 AND 4099
) ON Ano BETWEEN first_year AND last_year
