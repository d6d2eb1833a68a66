-- DuckDB also lists some three-letter abbreviations and System V zones that are no IANA names.
-- uses: own_days
WITH zones AS (
    SELECT name
    FROM pg_timezone_names()
    WHERE name NOT LIKE 'SystemV/%' AND (
        NOT regexp_full_match(name, '[A-Z]{3}')
        OR name IN (
            'CET', 'EET', 'EST', 'GMT', 'HST', 'MET', 'MST',
            'PRC', 'ROC', 'ROK', 'UCT', 'UTC', 'WET'
        )
    )
)
SELECT
    calendar_id,
    Data,
    E_DiaUtil,
    count(*) AS entry_count,
    coalesce(sum(amount_cents), 0)::BIGINT AS total_cents,
    count(*) FILTER (Data <> booked_at::DATE) AS shifted_count
FROM (
    SELECT *, timezone(coalesce(name, 'UTC'), timezone('UTC', booked_at))::DATE AS Data
    FROM ledger_entries JOIN calendar_specs USING (calendar_id) LEFT JOIN zones ON name = time_zone
)
JOIN own_days USING (calendar_id, Data)
GROUP BY ALL
