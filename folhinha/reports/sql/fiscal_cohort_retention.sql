-- uses: covered_entries
WITH cohorts AS (
    SELECT
        account_id,
        arg_min(AnoFiscal, Data) AS first_year,
        arg_min(TrimestreFiscal, Data) AS first_quarter,
        min(Data) AS first_day
    FROM covered_entries
    WHERE account_id IS NOT NULL
    GROUP BY account_id
)
SELECT
    first_year AS AnoFiscal,
    first_quarter AS TrimestreFiscal,
    date_diff('quarter', first_day, Data)::INT AS quarters_since,
    count(DISTINCT account_id) AS active_accounts,
    cohort_accounts,
    active_accounts / cohort_accounts AS retention
FROM (
    SELECT *, count(*) OVER (PARTITION BY first_year, first_quarter) AS cohort_accounts FROM cohorts
)
JOIN covered_entries USING (account_id)
GROUP BY first_year, first_quarter, quarters_since, cohort_accounts
