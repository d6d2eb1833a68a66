-- The standard calendar's business days, numbered from 1.
-- uses: standard_calendar
SELECT Data AS business_day, row_number() OVER (ORDER BY Data) AS number, AnoFiscal
FROM standard_calendar
WHERE E_DiaUtil = 1
