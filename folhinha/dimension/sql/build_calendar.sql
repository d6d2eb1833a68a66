-- uses: calendar_variants
SELECT * EXCLUDE (variant, today) FROM calendar_variants WHERE variant = 'corrected'
