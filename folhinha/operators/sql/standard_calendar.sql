-- The standard calendar, 2020 to 2029.
-- uses: standard_days
SELECT * FROM standard_days WHERE Ano BETWEEN 2020 AND 2029
