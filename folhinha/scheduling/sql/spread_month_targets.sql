-- A day's share is the step between two running totals that are cut to whole cents.
-- uses: winning_targets, own_days
SELECT
    calendar_id,
    Data,
    target_id,
    business_days,
    amount / business_days AS even_cents,
    (amount * place // business_days - amount * (place - 1) // business_days)::BIGINT AS share_cents
FROM (
    SELECT
        *,
        target_cents::HUGEINT AS amount,
        count(*) OVER (PARTITION BY target_id)::INT AS business_days,
        row_number() OVER (PARTITION BY target_id ORDER BY Data) AS place
    FROM winning_targets JOIN own_days USING (calendar_id, MesAnoNum)
    WHERE E_DiaUtil = 1
)
