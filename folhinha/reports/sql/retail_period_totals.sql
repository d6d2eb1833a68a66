-- uses: covered_entries
WITH weeks AS (
    SELECT
        week AS SemanaIsoNum,
        len([1 FOR opens IN [1, 5, 9, 14, 18, 22, 27, 31, 35, 40, 44, 48] IF opens <= week])::INT
            AS retail_period
    FROM range(1, 54) AS numbers(week)
),
periods AS (
    SELECT
        calendar_id,
        AnoIso,
        retail_period,
        count(*) AS entry_count,
        sum(cents)::BIGINT AS total_cents,
        sum(if(SemanaIsoNum = 53, 0, cents))::BIGINT AS comparable_cents
    FROM covered_entries JOIN weeks USING (SemanaIsoNum)
    GROUP BY ALL
)
SELECT periods.*, earlier.comparable_cents AS prior_year_cents
FROM periods
LEFT JOIN periods AS earlier
    ON (earlier.calendar_id, earlier.AnoIso + 1, earlier.retail_period)
        = (periods.calendar_id, periods.AnoIso, periods.retail_period)
