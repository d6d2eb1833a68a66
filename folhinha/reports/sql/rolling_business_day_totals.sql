-- uses: covered_entries, standard_business_days
WITH days AS (
    SELECT account_id, business_day, number, count(*) AS entries, sum(cents)::BIGINT AS cents
    FROM covered_entries ASOF JOIN standard_business_days ON Data <= business_day
    WHERE account_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    days.account_id,
    days.business_day AS Data,
    days.cents AS day_cents,
    sum(recent.entries)::BIGINT AS rolling_count,
    sum(recent.cents)::BIGINT AS rolling_cents
FROM days
JOIN days AS recent
    ON recent.account_id = days.account_id AND days.number - recent.number BETWEEN 0 AND 19
GROUP BY ALL
