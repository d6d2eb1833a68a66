-- uses: own_entries
SELECT
    calendar_id,
    period_label,
    period_start,
    sum(if(date_trunc(grain, Data) = period_start, cents, 0))::BIGINT AS period_cents,
    sum(if(Data BETWEEN period_start AND periods.today, cents, 0))::BIGINT AS to_date_cents,
    sum(if(date_trunc(grain, Data) = date_trunc(grain, period_start - 1), cents, 0))::BIGINT
        AS previous_cents
FROM (
    SELECT *, date_trunc(grain, today)::DATE AS period_start
    FROM (
        SELECT
            calendar_id,
            today,
            unnest(['day', 'week', 'month', 'quarter', 'year']) AS grain,
            unnest(['Data', 'Semana', 'Mês', 'Trimestre', 'Ano']) || ' atual' AS period_label
        FROM accepted_specs
    )
) AS periods
LEFT JOIN own_entries USING (calendar_id)
GROUP BY ALL
