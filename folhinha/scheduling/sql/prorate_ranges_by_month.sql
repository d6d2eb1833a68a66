-- A month's share is the step between two running totals that are cut to whole cents.
-- uses: date_spine
SELECT
    range_id,
    (year(Data) * 100 + month(Data))::INT AS MesAnoNum,
    year(Data - INTERVAL 3 MONTH) || '-' || year(Data + INTERVAL 9 MONTH) AS AnoFiscal,
    count(*)::INT AS day_count,
    any_value(price) * count(*) / any_value(length) AS even_cents,
    (
        any_value(price) * max(day_index) // any_value(length)
        - any_value(price) * (min(day_index) - 1) // any_value(length)
    )::BIGINT AS share_cents
FROM date_spine
JOIN (
    SELECT range_id, amount_cents::HUGEINT AS price, end_date - start_date + 1 AS length
    FROM date_ranges
    WHERE amount_cents IS NOT NULL
) USING (range_id)
GROUP BY ALL
