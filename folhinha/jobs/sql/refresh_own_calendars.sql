-- uses: own_days
SELECT
    calendar_id,
    Data,
    if(old.today IS NULL, 'insert', 'update') AS change_kind,
    new.Feriado,
    new.E_DiaUtil,
    new.DataAtual,
    new.SemanaAtual,
    new.MesAtual,
    new.TrimestreAtual,
    new.AnoAtual
FROM (
    SELECT * EXCLUDE (variant, today) FROM calendar_variants WHERE variant = 'refreshed'
    EXCEPT
    SELECT * EXCLUDE (today) FROM own_days
) AS new
LEFT JOIN own_days AS old USING (calendar_id, Data)
