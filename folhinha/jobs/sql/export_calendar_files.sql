-- uses: own_days
SELECT
    calendar_id,
    strftime(Data, '%-m/%-d/%Y') AS Data,
    COLUMNS(* EXCLUDE (calendar_id, today, Data))::VARCHAR
FROM own_days
