-- uses: covered_entries
WITH movements AS (
    SELECT account_id, Data, sum(cents) AS cents FROM covered_entries GROUP BY ALL
), lives AS (
    SELECT account_id, min(MesAnoNum) AS first_month, max(MesAnoNum) AS last_month
    FROM covered_entries
    WHERE account_id IS NOT NULL
    GROUP BY ALL
)
SELECT
    account_id,
    MesAnoNum,
    coalesce(sum(cents), 0)::BIGINT AS movement_cents,
    arg_max(balance, Data)::BIGINT AS closing_cents,
    avg(balance) FILTER (E_DiaUtil = 1) AS mean_balance_cents
FROM (
    SELECT *, sum(coalesce(cents, 0)) OVER (PARTITION BY account_id ORDER BY Data) AS balance
    FROM lives
    JOIN standard_calendar ON MesAnoNum BETWEEN first_month AND last_month
    LEFT JOIN movements USING (account_id, Data)
)
GROUP BY ALL
