-- uses: own_days
SELECT
    calendar_id,
    MesAnoNum,
    count(*)::INT AS day_count,
    count(*) FILTER (run_day < Data)::INT AS stale_days,
    count(*) FILTER (run_day < Data AND E_DiaUtil = 1)::INT AS stale_business_days,
    count(*) FILTER (last_day(run_day) < Data)::INT AS wrong_month_days,
    max(Data - run_day)::INT AS longest_lag_days
FROM own_days
ASOF JOIN (SELECT calendar_id AS unit, run_at::DATE AS run_day FROM refresh_runs)
    ON unit = calendar_id AND Data >= run_day
WHERE Data <= today
GROUP BY ALL
