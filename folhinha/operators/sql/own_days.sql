-- Every unit's own calendar, with its today.
-- uses: calendar_variants
SELECT * EXCLUDE (variant) FROM calendar_variants WHERE variant = 'own'
