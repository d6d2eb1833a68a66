-- uses: covered_entries
WITH observed AS (
    SELECT Data, E_Feriado, count(entry_id) AS entries, coalesce(sum(cents), 0)::BIGINT AS cents
    FROM standard_calendar LEFT JOIN booked_entries USING (Data)
    WHERE Data BETWEEN (SELECT min(Data) FROM covered_entries)
        AND (SELECT max(Data) FROM covered_entries)
    GROUP BY ALL
)
SELECT *, entry_count / nullif(baseline_count, 0) AS lift
FROM (
    SELECT
        holiday.Data AS holiday_day,
        (studied.Data - holiday.Data)::INT AS day_offset,
        Feriado,
        entries AS entry_count,
        cents AS total_cents,
        (
            SELECT avg(earlier.entries) FROM observed AS earlier
            WHERE studied.Data - earlier.Data IN (7, 14, 21, 28) AND earlier.E_Feriado = 0
        ) AS baseline_count
    FROM standard_calendar AS holiday
    JOIN observed AS studied ON studied.Data BETWEEN holiday.Data - 1 AND holiday.Data + 1
    WHERE holiday.E_Feriado = 1
)
