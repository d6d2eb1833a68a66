-- uses: own_days
SELECT * EXCLUDE (today) FROM own_days
