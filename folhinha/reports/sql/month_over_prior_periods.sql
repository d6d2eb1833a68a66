-- uses: covered_entries
WITH months AS (
    SELECT
        account_id, MesAnoNum, MesAnoNome, Ano * 12 + MesNum AS place, business_days,
        sum(cents)::BIGINT AS cents
    FROM covered_entries
    JOIN (
        SELECT MesAnoNum, sum(E_DiaUtil)::INT AS business_days FROM standard_calendar GROUP BY ALL
    ) USING (MesAnoNum)
    WHERE account_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    now.account_id,
    now.MesAnoNum,
    now.MesAnoNome,
    now.cents AS total_cents,
    month_ago.cents AS prior_month_cents,
    year_ago.cents AS prior_year_cents,
    now.business_days,
    (now.cents / now.business_days) / (nullif(year_ago.cents, 0) / year_ago.business_days)
        AS daily_ratio
FROM months AS now
LEFT JOIN months AS month_ago
    ON month_ago.account_id = now.account_id AND month_ago.place = now.place - 1
LEFT JOIN months AS year_ago
    ON year_ago.account_id = now.account_id AND year_ago.place = now.place - 12
