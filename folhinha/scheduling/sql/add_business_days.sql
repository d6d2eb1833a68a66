-- Step to the first business day in the term's direction, then along the list of business days.
-- uses: booked_entries, business_day_index
WITH listed AS (
    SELECT calendar_id, Data, row_number() OVER (PARTITION BY calendar_id ORDER BY Data) AS place
    FROM own_days
    WHERE E_DiaUtil = 1
)
SELECT entry_id, due.Data AS due_day, (due.Data - entry.Data)::INT AS calendar_days
FROM (
    SELECT
        *,
        CASE
            WHEN term_days < 0 THEN previous_business_day
            WHEN term_days = 0 AND E_DiaUtil = 1 THEN Data
            ELSE next_business_day
        END AS first_step
    FROM booked_entries LEFT JOIN business_day_index USING (calendar_id, Data)
) AS entry
LEFT JOIN listed AS step ON step.calendar_id = entry.calendar_id AND step.Data = first_step
LEFT JOIN listed AS due
    ON due.calendar_id = entry.calendar_id AND due.place = step.place + term_days - sign(term_days)
