-- uses: own_days, booked_entries
SELECT
    calendar_id,
    Data,
    old.Feriado AS old_holiday,
    new.Feriado AS new_holiday,
    old.E_DiaUtil AS old_business_day,
    new.E_DiaUtil AS new_business_day,
    count(entry_id) AS entry_count,
    coalesce(sum(cents), 0)::BIGINT AS total_cents
FROM own_days AS old
JOIN calendar_variants AS new USING (calendar_id, Data)
LEFT JOIN booked_entries USING (calendar_id, Data)
WHERE new.variant = 'edited' AND old.Feriado IS DISTINCT FROM new.Feriado
GROUP BY ALL
