SELECT row_id, count(*) OVER (PARTITION BY row_id) AS matches, other_row_id AS best_row_id,
       other_feed AS best_feed, offset_s
FROM same_trip_pairs
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY abs(offset_s), other_row_id) = 1
