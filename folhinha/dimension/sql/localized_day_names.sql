-- uses: unit_days, day_labels
WITH names AS (
    SELECT locale_code, name_kind, name_num, arg_max(name_text, name_id) AS name_text
    FROM locale_names
    WHERE name_text IS NOT NULL
    GROUP BY ALL
)
SELECT
    calendar_id,
    Data,
    month_name AS MesNome,
    left(month_name, 3) AS MesNomeAbrev,
    left(month_name, 3) || '/' || strftime(Data, '%y') AS MesAnoNome,
    weekday_name AS DiaSemanaNome,
    left(weekday_name, 3) AS DiaSemanaNomeAbrev
FROM (
    SELECT
        calendar_id,
        Data,
        coalesce(m.name_text, MesNome) AS month_name,
        coalesce(w.name_text, iso_weekday_name) AS weekday_name
    FROM unit_days
    JOIN day_labels USING (Data)
    JOIN calendar_specs AS spec USING (calendar_id)
    LEFT JOIN names AS m
        ON m.locale_code = spec.locale_code AND m.name_kind = 'month' AND m.name_num = MesNum
    LEFT JOIN names AS w
        ON w.locale_code = spec.locale_code AND w.name_kind = 'weekday' AND w.name_num = iso_weekday
)
