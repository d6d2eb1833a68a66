SELECT DISTINCT run_id, run_at::DATE AS today, make_date(year(run_at) + 5, 12, 31) AS last_day
FROM refresh_runs
