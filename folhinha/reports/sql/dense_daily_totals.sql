-- uses: own_days, booked_entries
SELECT
    *,
    max(Data) FILTER (entry_count > 0) OVER (PARTITION BY calendar_id ORDER BY Data)
        AS last_active_day
FROM (
    SELECT
        calendar_id,
        Data,
        E_DiaUtil,
        count(entry_id) AS entry_count,
        coalesce(sum(cents), 0)::BIGINT AS total_cents
    FROM own_days LEFT JOIN booked_entries USING (calendar_id, Data)
    WHERE Data <= today
    GROUP BY ALL
)
