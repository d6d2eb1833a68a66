-- uses: own_days
SELECT
    calendar_id,
    Data,
    E_DiaUtil,
    sum(E_DiaUtil) OVER days::INT AS running_number,
    sum(E_DiaUtil) OVER (in_month ORDER BY Data)::INT AS month_number,
    sum(E_DiaUtil) OVER (in_month ORDER BY Data DESC)::INT - E_DiaUtil AS month_remaining,
    max(Data) FILTER (E_DiaUtil = 1) OVER (days ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
        AS previous_business_day,
    min(Data) FILTER (E_DiaUtil = 1) OVER (days ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
        AS next_business_day
FROM own_days
WINDOW
    days AS (PARTITION BY calendar_id ORDER BY Data),
    in_month AS (PARTITION BY calendar_id, MesAnoNum)
