-- uses: trip_summaries
SELECT * FROM trip_summaries
