-- uses: covered_entries
SELECT
    calendar_id,
    SemanaAnoIsoNum,
    day_kind,
    count(*) AS entry_count,
    sum(cents)::BIGINT AS total_cents
FROM (SELECT DISTINCT * FROM covered_entries)
GROUP BY ALL
