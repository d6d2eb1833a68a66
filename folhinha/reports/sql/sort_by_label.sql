-- uses: booked_entries, sorted_labels
SELECT
    label_column,
    label,
    row_number() OVER (PARTITION BY label_column ORDER BY sort_value)::INT AS sort_position,
    sum(entries)::BIGINT AS entry_count,
    sum(cents)::BIGINT AS total_cents
FROM (
    SELECT entries, cents, unnest(labels, recursive := true)
    FROM (SELECT Data, count(*) AS entries, sum(cents) AS cents FROM booked_entries GROUP BY Data)
    JOIN sorted_labels USING (Data)
    WHERE variant = 'standard' AND year(Data) BETWEEN 2020 AND 2029
)
GROUP BY label_column, label, sort_value
