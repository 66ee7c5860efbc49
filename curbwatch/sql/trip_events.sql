-- uses: lifecycle_rows
SELECT * FROM lifecycle_rows WHERE trip_id IS NOT NULL AND event_time IS NOT NULL
