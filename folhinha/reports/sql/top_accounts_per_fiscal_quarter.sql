-- uses: own_entries
SELECT
    calendar_id,
    AnoFiscal,
    TrimestreFiscal,
    row_number() OVER (in_quarter ORDER BY sum(cents) DESC, account_id)::INT AS account_rank,
    account_id,
    sum(cents)::BIGINT AS total_cents,
    sum(cents) / nullif(sum(sum(cents)) OVER in_quarter, 0) AS quarter_share
FROM own_entries
WHERE account_id IS NOT NULL
GROUP BY calendar_id, AnoFiscal, TrimestreFiscal, account_id
WINDOW in_quarter AS (PARTITION BY calendar_id, AnoFiscal, TrimestreFiscal)
QUALIFY account_rank <= 3
