-- The order history's calendar columns for days of any year.
-- uses: calendar_variants
SELECT * EXCLUDE (variant, calendar_id, today) FROM calendar_variants WHERE variant = 'orders'
