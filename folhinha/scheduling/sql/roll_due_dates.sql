-- uses: standard_rolls
SELECT
    entry_id,
    Data AS due_day,
    following_day,
    preceding_day,
    if(last_day(following_day) = last_day(Data), following_day, preceding_day)
        AS modified_following_day
FROM ledger_entries
LEFT JOIN standard_rolls
    ON Data - DATE '2020-01-01' = booked_at::DATE - DATE '2020-01-01' + term_days
