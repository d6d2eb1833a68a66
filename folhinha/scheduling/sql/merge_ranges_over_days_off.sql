-- A spell opens with a range that no earlier range reaches without missing a business day.
-- uses: standard_business_days
WITH usable AS (
    SELECT
        *,
        (SELECT min(business_day) FROM standard_business_days WHERE business_day > end_date)
            AS reach
    FROM date_ranges
    WHERE account_id IS NOT NULL
        AND start_date <= end_date AND year(start_date) >= 2020 AND year(end_date) <= 2029
), openings AS (
    SELECT DISTINCT account_id, start_date AS first_day
    FROM usable AS later
    WHERE NOT EXISTS (
        FROM usable AS earlier
        WHERE earlier.account_id = later.account_id AND earlier.start_date < later.start_date
            AND (earlier.reach IS NULL OR earlier.reach >= later.start_date)
    )
)
SELECT
    *,
    (
        SELECT count(*)::INT FROM standard_business_days
        WHERE business_day BETWEEN first_day AND last_day
    ) AS business_days
FROM (
    SELECT usable.account_id, first_day, max(end_date) AS last_day, count(*) AS range_count
    FROM usable
    ASOF JOIN openings ON usable.account_id = openings.account_id AND start_date >= first_day
    GROUP BY ALL
)
