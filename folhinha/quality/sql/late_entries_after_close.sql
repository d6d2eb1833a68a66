-- uses: covered_entries
SELECT
    calendar_id,
    MesAnoNum,
    close_day,
    count(*) AS entry_count,
    sum(cents)::BIGINT AS total_cents,
    count(*) FILTER (received_at::DATE > close_day) AS late_count,
    sum(if(received_at::DATE > close_day, cents, 0))::BIGINT AS late_cents
FROM (SELECT DISTINCT * FROM covered_entries)
LEFT JOIN (
    SELECT Data AS close_day
    FROM standard_calendar
    WHERE E_DiaUtil = 1
    QUALIFY row_number() OVER (PARTITION BY MesAnoNum ORDER BY Data) = 5
) ON date_trunc('month', close_day) = last_day(Data) + 1
GROUP BY ALL
