"""Reference SQL (DuckDB dialect) for the trip-log and edge-feed jobs, used to test them."""

# Tokenised trip lines: fifteen unquoted text fields, the field count, the
# parsed times and gender, and the first failing check.
TRIP_DECODED = r"""
WITH lines AS (
  SELECT record_id, any_value(log_time) AS log_time, any_value(value) AS value FROM trip_log GROUP BY record_id
), tok AS (
  SELECT *, list_transform(regexp_extract_all(',' || value, ',("(?:[^"]|"")*"|[^,]*)', 1),
      lambda x: CASE WHEN length(x) >= 2 AND x LIKE '"%"' THEN replace(x[2:-2], '""', '"') ELSE x END) AS f
  FROM lines
), named AS (
  SELECT record_id, make_timestamp(epoch_us(log_time)) AS log_time, value, len(f) AS n_fields,
    coalesce(f[1], '') AS trip_duration, coalesce(f[2], '') AS start_time, coalesce(f[3], '') AS stop_time,
    coalesce(f[4], '') AS start_station_id, coalesce(f[5], '') AS start_station_name,
    coalesce(f[6], '') AS start_latitude, coalesce(f[7], '') AS start_longitude,
    coalesce(f[8], '') AS end_station_id, coalesce(f[9], '') AS end_station_name,
    coalesce(f[10], '') AS end_latitude, coalesce(f[11], '') AS end_longitude,
    coalesce(f[12], '') AS bike_id, coalesce(f[13], '') AS user_type, coalesce(f[14], '') AS birth_year,
    coalesce(f[15], '') AS gender
  FROM tok
), parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(start_time, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?')
      THEN try_strptime(regexp_replace(start_time, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9:]{8}).*$',
                                       '\1-\2-\3 \4'), '%Y-%m-%d %H:%M:%S')
           + to_milliseconds(TRY_CAST(rpad(coalesce(regexp_extract(start_time, '\.([0-9]{1,3})', 1), ''), 3, '0')
                                       AS INTEGER)) END AS start_ts,
    CASE WHEN regexp_full_match(stop_time, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?')
      THEN try_strptime(regexp_replace(stop_time, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9:]{8}).*$',
                                       '\1-\2-\3 \4'), '%Y-%m-%d %H:%M:%S')
           + to_milliseconds(TRY_CAST(rpad(coalesce(regexp_extract(stop_time, '\.([0-9]{1,3})', 1), ''), 3, '0')
                                       AS INTEGER)) END AS stop_ts,
    CASE WHEN NOT regexp_full_match(gender, '[+-]?[0-9]+') THEN NULL
         WHEN TRY_CAST(gender AS HUGEINT) = 1 THEN 'Male' WHEN TRY_CAST(gender AS HUGEINT) = 2 THEN 'Female'
         ELSE 'Unknown' END AS gender_name
  FROM named
), trips AS (
  SELECT *,
    CASE WHEN trip_duration = 'tripduration' THEN 'header' WHEN n_fields < 15 THEN 'short_row'
         WHEN start_ts IS NULL OR stop_ts IS NULL THEN 'bad_time' WHEN gender_name IS NULL THEN 'bad_gender'
    END AS reason
  FROM parsed
), valid AS (
  SELECT *, upper(md5('trip:' || record_id || ':rider')) AS rider_id,
    upper(md5('trip:' || record_id || ':Ride')) AS ride_edge_id
  FROM trips WHERE reason IS NULL
), tedges AS (
  SELECT record_id, 'Ride' AS edge_label, ride_edge_id AS edge_id, stop_ts AS ts, rider_id AS src_id,
         'User' AS src_label, bike_id AS dst_id, 'Bike' AS dst_label, NULL AS ride_id,
         trip_duration AS d, start_time AS st, stop_time AS et FROM valid
  UNION ALL SELECT record_id, 'TripFrom', upper(md5('trip:' || record_id || ':TripFrom')), start_ts, rider_id, 'User',
         start_station_id, 'Station', ride_edge_id, NULL, NULL, NULL FROM valid
  UNION ALL SELECT record_id, 'TripTo', upper(md5('trip:' || record_id || ':TripTo')), stop_ts, rider_id, 'User',
         end_station_id, 'Station', ride_edge_id, NULL, NULL, NULL FROM valid
  UNION ALL SELECT record_id, 'RiddenFrom', upper(md5('trip:' || record_id || ':RiddenFrom')), start_ts, bike_id,
         'Bike', start_station_id, 'Station', ride_edge_id, NULL, NULL, NULL FROM valid
  UNION ALL SELECT record_id, 'RiddenTo', upper(md5('trip:' || record_id || ':RiddenTo')), stop_ts, bike_id, 'Bike',
         end_station_id, 'Station', ride_edge_id, NULL, NULL, NULL FROM valid
)
"""

TRIP_FIELDS = ("trip_duration, start_time, stop_time, start_station_id, start_station_name, start_latitude, "
               "start_longitude, end_station_id, end_station_name, end_latitude, end_longitude, bike_id, "
               "user_type, birth_year, gender")

TRIP_RECORDS = TRIP_DECODED + f"""
SELECT record_id, {TRIP_FIELDS} FROM trips WHERE trip_duration <> 'tripduration' AND n_fields >= 15
"""

TRIP_TIMESTAMPS = TRIP_DECODED + """
SELECT record_id, start_time, stop_time, start_ts, stop_ts FROM trips
WHERE trip_duration <> 'tripduration' AND n_fields >= 15
"""

RIDER_GENDER = TRIP_DECODED + """
SELECT record_id, gender AS gender_code, gender_name AS gender FROM trips
WHERE trip_duration <> 'tripduration' AND n_fields >= 15
"""

TRIP_REJECTS = TRIP_DECODED + "SELECT record_id, log_time, reason, value FROM trips WHERE reason IS NOT NULL"

TRIP_EDGES = TRIP_DECODED + """
SELECT record_id, edge_label, edge_id, ts, 1::BIGINT AS edge_count, src_id, src_label, dst_id, dst_label,
       ride_id, d AS trip_duration, st AS start_time, et AS stop_time FROM tedges
"""

TRIP_IDS = TRIP_DECODED + """
SELECT record_id, rider_id, ride_edge_id AS ride_id, upper(md5('trip:' || record_id || ':TripFrom')) AS trip_from_id,
       upper(md5('trip:' || record_id || ':TripTo')) AS trip_to_id,
       upper(md5('trip:' || record_id || ':RiddenFrom')) AS ridden_from_id,
       upper(md5('trip:' || record_id || ':RiddenTo')) AS ridden_to_id
FROM valid
"""

TRIP_VERTICES = TRIP_DECODED + """
SELECT record_id, 'rider' AS role, rider_id AS vertex_id, 'User' AS vertex_label, NULL AS name, NULL AS latitude,
       NULL AS longitude, user_type, birth_year, gender_name AS gender FROM valid
UNION ALL SELECT record_id, 'bike', bike_id, 'Bike', NULL, NULL, NULL, NULL, NULL, NULL FROM valid
UNION ALL SELECT record_id, 'start_station', start_station_id, 'Station', start_station_name, start_latitude,
       start_longitude, NULL, NULL, NULL FROM valid
UNION ALL SELECT record_id, 'end_station', end_station_id, 'Station', end_station_name, end_latitude,
       end_longitude, NULL, NULL, NULL FROM valid
"""

VERTEX_STREAM = TRIP_DECODED + """
SELECT record_id, edge_label, 'source' AS role, src_id AS vertex_id, src_label AS vertex_label, ts FROM tedges
UNION ALL SELECT record_id, edge_label, 'target', dst_id, dst_label, ts FROM tedges
"""

TRIP_WINDOW_SUMMARY = TRIP_DECODED + """
, w AS (
  SELECT t.*, epoch_ms(ts) AS t_ms,
         (epoch_ms(ts) - ((epoch_ms(ts) % 7200000) + 7200000) % 7200000) - k * 7200000 AS ws
  FROM tedges t, range(0, 3) AS r(k)
)
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 21600000) * 1000) AS window_end,
       src_label, edge_label, dst_label, count(*)::BIGINT AS edge_count
FROM w WHERE ws + 21600000 > t_ms GROUP BY ALL
"""

# The flattened edge feed: valid rows in canonical form.
FEED_VALID = r"""
WITH feed AS (
  SELECT edge_id, edge_label, make_timestamp(epoch_us(ts)) AS ts, edge_count, src_id, src_label, dst_id,
         dst_label, remark,
    CASE WHEN remark = 'Weibo' THEN 'Weibo' ELSE 'Comment' END AS x
  FROM edge_feed
  WHERE edge_label IN ('Fans', 'At', 'Author', 'ReplyOf', 'BelongTo', 'Mentioned') AND ts IS NOT NULL
), canonical AS (
  SELECT edge_id, edge_label, ts, coalesce(edge_count, 1)::BIGINT AS edge_count, src_id,
    coalesce(src_label, CASE edge_label WHEN 'Fans' THEN 'User' WHEN 'At' THEN x WHEN 'Author' THEN 'User'
      WHEN 'ReplyOf' THEN 'Comment' WHEN 'BelongTo' THEN 'Weibo' WHEN 'Mentioned' THEN x END) AS src_label,
    dst_id,
    coalesce(dst_label, CASE edge_label WHEN 'Fans' THEN 'User' WHEN 'At' THEN 'User' WHEN 'Author' THEN x
      WHEN 'ReplyOf' THEN x WHEN 'BelongTo' THEN 'Tag' WHEN 'Mentioned' THEN 'Weibo' END) AS dst_label,
    remark
  FROM feed
)
"""

FEED_INGEST = FEED_VALID + "SELECT * FROM canonical"

FEED_WINDOW_SUMMARY = FEED_VALID + """
, w AS (
  SELECT c.*, epoch_ms(ts) AS t_ms,
         (epoch_ms(ts) - ((epoch_ms(ts) % 7200000) + 7200000) % 7200000) - k * 7200000 AS ws
  FROM canonical c, range(0, 3) AS r(k)
)
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 21600000) * 1000) AS window_end,
       src_label, edge_label, dst_label, sum(edge_count)::BIGINT AS total_count
FROM w WHERE ws + 21600000 > t_ms GROUP BY ALL
"""
