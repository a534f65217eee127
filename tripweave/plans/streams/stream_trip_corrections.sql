-- uses: merge_trip_corrections
FROM merge_trip_corrections
