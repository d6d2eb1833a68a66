-- uses: standard_rolls
SELECT range_id, bill_number, bill_day, following_day AS pay_day, AnoFiscal
FROM (
    SELECT *, (start_date + to_months(bill_number - 1))::DATE AS bill_day
    FROM (
        SELECT
            *,
            unnest(generate_series(1, (billed_until - start_date) // 28 + 1))::INT AS bill_number
        FROM (SELECT *, coalesce(end_date, DATE '2024-10-15') AS billed_until FROM date_ranges)
    )
    WHERE bill_day <= billed_until
)
LEFT JOIN standard_rolls ON Data = bill_day
LEFT JOIN standard_business_days ON business_day = following_day
