-- uses: date_spine, own_days
SELECT range_id, day_count, business_days, weekend_days, holiday_days
FROM date_ranges
LEFT JOIN (
    SELECT
        range_id AS counted_id,
        count(*)::INT AS day_count,
        sum(E_DiaUtil)::INT AS business_days,
        sum(E_FinalSemana)::INT AS weekend_days,
        sum(E_Feriado * (1 - E_FinalSemana))::INT AS holiday_days
    FROM date_spine JOIN own_days USING (calendar_id, Data)
    GROUP BY range_id
) ON counted_id = range_id AND day_count = end_date - start_date + 1
