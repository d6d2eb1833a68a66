-- uses: booked_entries, day_labels
SELECT
    entry_id,
    year(shifted) || if(start_month = 1, '', '-' || (year(shifted) + 1)) AS AnoFiscal,
    month(shifted)::INT AS MesFiscalNum,
    'T' || quarter(shifted) AS TrimestreFiscal,
    if(shifted IS NULL, NULL, MesNome) AS MesFiscalNome,
    left(MesFiscalNome, 3) AS MesFiscalNomeAbrev
FROM (
    SELECT *, Data - to_months(start_month - 1) AS shifted
    FROM booked_entries
    LEFT JOIN day_labels USING (Data)
    LEFT JOIN (
        SELECT calendar_id, coalesce(fiscal_start_month, 4) AS start_month
        FROM calendar_specs
        WHERE start_month BETWEEN 1 AND 12
    ) USING (calendar_id)
)
