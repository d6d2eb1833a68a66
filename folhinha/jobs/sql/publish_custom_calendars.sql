-- uses: publish_own_calendars, localized_day_names
WITH holidays AS (
    SELECT
        calendar_id,
        Data,
        string_agg(Feriado, ' / ' ORDER BY rule_kind = 'movable', is_own, rule_order, rule_id)
            AS joined
    FROM (
        SELECT calendar_id, Data, Feriado, rule_kind, true AS is_own, rule_order, rule_id
        FROM unit_holidays
        WHERE variant = 'own'
        UNION ALL
        SELECT calendar_id, Data, Feriado, rule_kind, false, rule_order, 0
        FROM accepted_specs AS unit
        JOIN standard_holidays ON Ano BETWEEN year(first_day) AND year(last_day)
        WHERE Feriado NOT IN ('Aniversário de São Paulo', 'Revolução Constitucionalista')
            AND NOT EXISTS (
                FROM rule_statuses AS own
                WHERE own.calendar_id = unit.calendar_id AND own.holiday_name = Feriado
                    AND rule_set = 'stored' AND rule_status = 'effective'
            )
    )
    GROUP BY calendar_id, Data
)
SELECT days.* REPLACE (
    joined AS Feriado,
    (joined IS NOT NULL)::INT AS E_Feriado,
    (joined IS NULL AND E_FinalSemana = 0)::INT AS E_DiaUtil,
    names.MesNome AS MesNome,
    names.MesNomeAbrev AS MesNomeAbrev,
    names.MesAnoNome AS MesAnoNome,
    names.DiaSemanaNome AS DiaSemanaNome,
    names.DiaSemanaNomeAbrev AS DiaSemanaNomeAbrev,
    if(days.MesAtual = 'Mês atual', 'Mês atual', names.MesAnoNome) AS MesAtual,
    names.MesNome AS MesFiscalNome,
    names.MesNomeAbrev AS MesFiscalNomeAbrev
)
FROM publish_own_calendars AS days
JOIN localized_day_names AS names USING (calendar_id, Data)
LEFT JOIN holidays USING (calendar_id, Data)
