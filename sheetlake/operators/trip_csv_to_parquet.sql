-- Trip lines typed against the fixed 11-field schema; malformed lines left out.
WITH p AS (SELECT path, line_no, string_split(line, ',') AS f FROM trip_csv_lines WHERE line_no > 1),
t AS (
    SELECT path, line_no, len(f) AS n,
           CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END AS vendor_id,
           try_strptime(f[2], '%Y-%m-%d %H:%M:%S') AS pickup_at,
           try_strptime(f[3], '%Y-%m-%d %H:%M:%S') AS dropoff_at,
           CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN TRY_CAST(f[4] AS INTEGER) END AS passenger_count,
           CASE WHEN regexp_full_match(f[5], '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(f[5] AS DOUBLE) END AS trip_distance,
           CASE WHEN regexp_full_match(f[6], '[+-]?[0-9]+') THEN TRY_CAST(f[6] AS INTEGER) END AS pu_zone,
           CASE WHEN regexp_full_match(f[7], '[+-]?[0-9]+') THEN TRY_CAST(f[7] AS INTEGER) END AS do_zone,
           CASE WHEN regexp_full_match(f[8], '[+-]?[0-9]+') THEN TRY_CAST(f[8] AS INTEGER) END AS payment_type,
           CASE WHEN regexp_full_match(f[9], '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(f[9] AS DOUBLE) END AS fare_amount,
           CASE WHEN regexp_full_match(f[10], '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(f[10] AS DOUBLE) END AS tip_amount,
           CASE WHEN regexp_full_match(f[11], '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(f[11] AS DOUBLE) END AS total_amount,
           f
    FROM p
)
SELECT path, line_no, vendor_id, pickup_at, dropoff_at, passenger_count, trip_distance, pu_zone, do_zone,
       payment_type, fare_amount, tip_amount, total_amount
FROM t
WHERE n = 11
  AND (f[1] = '' OR vendor_id IS NOT NULL) AND (f[2] = '' OR pickup_at IS NOT NULL) AND (f[3] = '' OR dropoff_at IS NOT NULL)
  AND (f[4] = '' OR passenger_count IS NOT NULL) AND (f[5] = '' OR trip_distance IS NOT NULL)
  AND (f[6] = '' OR pu_zone IS NOT NULL) AND (f[7] = '' OR do_zone IS NOT NULL) AND (f[8] = '' OR payment_type IS NOT NULL)
  AND (f[9] = '' OR fare_amount IS NOT NULL) AND (f[10] = '' OR tip_amount IS NOT NULL) AND (f[11] = '' OR total_amount IS NOT NULL)
