-- uses: covered_entries
SELECT
    account_id,
    AnoFiscal,
    sum(cents) FILTER (MesNum = 4)::BIGINT AS abr_cents,
    sum(cents) FILTER (MesNum = 5)::BIGINT AS mai_cents,
    sum(cents) FILTER (MesNum = 6)::BIGINT AS jun_cents,
    sum(cents) FILTER (MesNum = 7)::BIGINT AS jul_cents,
    sum(cents) FILTER (MesNum = 8)::BIGINT AS ago_cents,
    sum(cents) FILTER (MesNum = 9)::BIGINT AS set_cents,
    sum(cents) FILTER (MesNum = 10)::BIGINT AS out_cents,
    sum(cents) FILTER (MesNum = 11)::BIGINT AS nov_cents,
    sum(cents) FILTER (MesNum = 12)::BIGINT AS dez_cents,
    sum(cents) FILTER (MesNum = 1)::BIGINT AS jan_cents,
    sum(cents) FILTER (MesNum = 2)::BIGINT AS fev_cents,
    sum(cents) FILTER (MesNum = 3)::BIGINT AS mar_cents,
    sum(cents)::BIGINT AS total_cents
FROM covered_entries
GROUP BY ALL
