-- uses: own_days
SELECT
    here.calendar_id,
    parent_id,
    here.MesAnoNum,
    count(*) FILTER (here.E_DiaUtil = 1 AND there.E_DiaUtil = 1)::INT AS shared_days,
    count(*) FILTER (here.E_DiaUtil > there.E_DiaUtil)::INT AS own_days,
    count(*) FILTER (here.E_DiaUtil < there.E_DiaUtil)::INT AS partner_days
FROM own_days AS here
JOIN calendar_specs USING (calendar_id)
JOIN own_days AS there ON there.calendar_id = parent_id AND there.Data = here.Data
WHERE here.E_FinalSemana = 0
GROUP BY ALL
