-- uses: covered_entries
WITH days AS (
    SELECT
        calendar_id,
        Ano,
        (Data - easter)::INT AS easter_offset,
        Data,
        count(*) AS entry_count,
        sum(cents)::BIGINT AS total_cents
    FROM covered_entries JOIN easter_years USING (Ano)
    WHERE easter_offset BETWEEN -48 AND 60
    GROUP BY ALL
)
SELECT days.*, earlier.total_cents AS prior_year_cents
FROM days
LEFT JOIN days AS earlier
    ON earlier.calendar_id = days.calendar_id
    AND earlier.easter_offset = days.easter_offset
    AND earlier.Ano = days.Ano - 1
