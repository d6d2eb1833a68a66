-- The dated holidays of every version of every unit.
-- uses: unit_versions, rule_statuses, easter_years
SELECT
    variant,
    calendar_id,
    Ano,
    holiday_name AS Feriado,
    rule_kind,
    coalesce(easter + offset_days, make_date(Ano, month_num, 1) + day_num - 1) AS Data,
    rule_order,
    rule_id
FROM unit_versions
JOIN (FROM rule_statuses WHERE rule_status = 'effective') USING (rule_set, calendar_id)
JOIN easter_years ON Ano BETWEEN year(first_day) AND year(last_day)
WHERE rule_kind = 'movable' OR month(Data) = month_num
