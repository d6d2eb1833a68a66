-- uses: standard_calendar
SELECT
    entry_id,
    CASE WHEN doc_day IS NOT NULL THEN form WHEN typed <> '' THEN 'invalid' ELSE 'missing' END
        AS date_form,
    doc_day,
    AnoFiscal,
    E_DiaUtil
FROM (
    SELECT
        entry_id,
        trim(doc_date, ' ') AS typed,
        CASE
            WHEN regexp_full_match(typed, '\d{4}-\d\d-\d\d') THEN 'iso'
            WHEN regexp_full_match(typed, '\d\d/\d\d/\d{4}') THEN 'day_first'
            WHEN regexp_full_match(typed, '\d{8}') THEN 'compact'
            WHEN regexp_full_match(typed, '\d{5}') THEN 'serial'
        END AS form,
        CASE form
            WHEN 'iso' THEN try_strptime(typed, '%Y-%m-%d')
            WHEN 'day_first' THEN try_strptime(typed, '%d/%m/%Y')
            WHEN 'compact' THEN try_strptime(typed, '%Y%m%d')
            WHEN 'serial' THEN DATE '1899-12-30' + try_cast(typed AS INT)
        END::DATE AS parsed,
        if(year(parsed) BETWEEN 1900 AND 2199, parsed, NULL) AS doc_day
    FROM ledger_entries
)
LEFT JOIN standard_calendar ON Data = doc_day
