-- uses: inherit_holiday_rules, accepted_specs, easter_years
SELECT
    inherited.calendar_id,
    Ano,
    inherited.holiday_name AS Feriado,
    rule_kind,
    coalesce(easter + offset_days, make_date(Ano, month_num, 1) + day_num - 1) AS Data,
    source_calendar_id
FROM inherit_holiday_rules AS inherited
JOIN accepted_specs USING (calendar_id)
JOIN (FROM rule_statuses WHERE rule_set = 'stored') USING (rule_kind, rule_id)
JOIN easter_years ON Ano BETWEEN year(first_day) AND year(last_day)
WHERE rule_kind = 'movable' OR month(Data) = month_num
