-- The entries that lie in their unit's own calendar, with its columns.
-- uses: booked_entries, own_days
SELECT * FROM booked_entries JOIN own_days USING (calendar_id, Data)
