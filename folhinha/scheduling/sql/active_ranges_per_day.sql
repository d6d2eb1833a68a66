-- uses: own_days
SELECT
    own_days.calendar_id,
    Data,
    E_DiaUtil,
    count(*) FILTER (start_date = Data) AS started_count,
    count(*) FILTER (end_date = Data) AS ended_count,
    count(range_id) AS active_count,
    count(DISTINCT account_id) AS active_accounts
FROM own_days
LEFT JOIN date_ranges
    ON date_ranges.calendar_id = own_days.calendar_id
    AND Data BETWEEN start_date AND coalesce(end_date, DATE '9999-12-31')
GROUP BY ALL
