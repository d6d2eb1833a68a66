-- Add up the overlap of the delay with the office hours of each business day.
-- uses: standard_business_days
SELECT
    entry_id,
    CASE WHEN booked_at <= received_at AND year(booked_at) >= 2020 AND year(received_at) <= 2029
    THEN (
        SELECT coalesce(sum(greatest(
            0,
            epoch_us(least(received_at, business_day + INTERVAL 18 HOUR))
                - epoch_us(greatest(booked_at, business_day + INTERVAL 9 HOUR))
        )), 0)::BIGINT // 1000000
        FROM standard_business_days
        WHERE business_day BETWEEN booked_at::DATE AND received_at::DATE
    ) END AS business_seconds
FROM ledger_entries
