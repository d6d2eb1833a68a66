-- uses: booked_entries, standard_calendar
SELECT
    AnoFiscal, MesFiscalNome, MesFiscalNum, DiaSemanaNome, DiaSemanaNum, channel,
    count(*) AS entry_count,
    sum(cents)::BIGINT AS total_cents,
    coalesce(sum(quantity), 0)::BIGINT AS total_quantity
FROM booked_entries LEFT JOIN standard_calendar USING (Data)
GROUP BY ALL
