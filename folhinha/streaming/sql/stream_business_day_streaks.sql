-- uses: covered_entries, standard_business_days
SELECT
    account_id,
    min(Data) AS first_day,
    max(Data) AS last_day,
    count(DISTINCT Data)::INT AS business_days,
    count(*) AS entry_count,
    sum(cents)::BIGINT AS total_cents
FROM (
    SELECT *, number - dense_rank() OVER (PARTITION BY account_id ORDER BY number) AS streak
    FROM (SELECT DISTINCT entry_id, account_id, Data, cents FROM covered_entries)
    JOIN standard_business_days ON business_day = Data
    WHERE account_id IS NOT NULL
)
GROUP BY account_id, streak
