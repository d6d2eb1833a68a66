-- The nearest business days on either side of each day of the standard calendar.
-- uses: standard_business_days
SELECT
    Data,
    (SELECT min(business_day) FROM standard_business_days WHERE business_day >= Data)
        AS following_day,
    (SELECT max(business_day) FROM standard_business_days WHERE business_day <= Data)
        AS preceding_day
FROM standard_calendar
