-- uses: own_entries
WITH active AS (SELECT DISTINCT calendar_id, Data, Data AS active_day FROM own_entries)
SELECT calendar_id, min(Data) AS first_day, max(Data) AS last_day, count(*)::INT AS silent_days
FROM (
    SELECT
        *,
        count(active_day) FILTER (E_DiaUtil = 1) OVER (unit ORDER BY Data) AS run,
        Data BETWEEN min(active_day) OVER unit AND max(active_day) OVER unit AS is_observed
    FROM own_days LEFT JOIN active USING (calendar_id, Data)
    WINDOW unit AS (PARTITION BY calendar_id)
)
WHERE is_observed AND E_DiaUtil = 1 AND active_day IS NULL
GROUP BY calendar_id, run
