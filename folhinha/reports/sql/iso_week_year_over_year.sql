-- uses: covered_entries
WITH weeks AS (
    SELECT
        calendar_id, SemanaAnoIsoNum, SemanaAnoIsoNome,
        count(*) AS entry_count,
        sum(cents)::BIGINT AS total_cents
    FROM covered_entries
    GROUP BY ALL
)
SELECT
    weeks.*,
    earlier.total_cents AS prior_year_cents,
    weeks.total_cents - earlier.total_cents AS change_cents
FROM weeks
LEFT JOIN weeks AS earlier
    ON earlier.calendar_id = weeks.calendar_id
    AND earlier.SemanaAnoIsoNum = weeks.SemanaAnoIsoNum - 100
