-- uses: own_days
WITH marked AS (
    SELECT
        *,
        sum(E_DiaUtil) OVER days AS run,
        lag(E_DiaUtil) OVER days = 0 AND lead(E_DiaUtil) OVER days = 0 AS between_days_off
    FROM own_days
    WINDOW days AS (PARTITION BY calendar_id ORDER BY Data)
)
SELECT
    calendar_id,
    min(Data) AS first_day,
    max(Data) AS last_day,
    'break' AS span_kind,
    count(*)::INT AS day_count,
    sum(E_Feriado)::INT AS holiday_days
FROM marked
WHERE E_DiaUtil = 0
GROUP BY calendar_id, run
HAVING count(*) >= 3
UNION ALL
SELECT calendar_id, Data, Data, 'bridge', 1, 0 FROM marked WHERE E_DiaUtil = 1 AND between_days_off
