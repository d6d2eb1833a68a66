-- uses: unit_chains, booked_entries, own_days
SELECT
    ancestor_id AS calendar_id,
    AnoFiscal,
    TrimestreFiscal,
    count(DISTINCT entry.calendar_id) AS unit_count,
    count(*) AS entry_count,
    sum(cents)::BIGINT AS total_cents
FROM booked_entries AS entry
JOIN unit_chains ON unit_chains.calendar_id = entry.calendar_id
JOIN own_days ON own_days.calendar_id = ancestor_id AND own_days.Data = entry.Data
GROUP BY ALL
