"""Reference SQL (DuckDB dialect) for the reports, used to test them."""

from edgestream.plans.control_sql import WITH_EDGES
from edgestream.plans.ingest_sql import REPLY_THREAD_ROOTS, STREAM_WINDOW_SUMMARY, SUMMARY_UNION
from edgestream.plans.social_sql import SNAPSHOT_EDGES, SOCIAL_DECODED, WINDOW_EDGE_SUMMARY
from edgestream.plans.trips_sql import TRIP_DECODED

USER_INTERACTIONS = SOCIAL_DECODED + """
, made AS (
  SELECT dst_label AS label, dst_id AS id, arg_max(src_id, (ts_ms, record_id)) AS author
  FROM edges WHERE edge_label = 'Author' GROUP BY ALL
), pairs AS (
  SELECT CASE WHEN edge_label = 'Fans' THEN src_id ELSE s.author END AS from_user,
    CASE WHEN edge_label IN ('Fans', 'At') THEN dst_id ELSE d.author END AS to_user, edge_label, edge_id, ts
  FROM edges LEFT JOIN made s ON s.label = src_label AND s.id = src_id
  LEFT JOIN made d ON d.label = dst_label AND d.id = dst_id
  WHERE edge_label IN ('Fans', 'At', 'ReplyOf', 'Mentioned')
)
SELECT from_user, to_user, edge_label, count(DISTINCT edge_id)::BIGINT AS interactions,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM pairs WHERE from_user IS NOT NULL AND to_user IS NOT NULL GROUP BY ALL
"""

TRENDING_TAGS = SOCIAL_DECODED + """
, uses AS (
  SELECT (ts_ms - ((ts_ms % 7200000) + 7200000) % 7200000) - k * 7200000 AS ws, dst_id AS tag_id, src_id, ts_ms, record_id,
         json_extract_string(dst, '$.name') AS name
  FROM edges, range(0, 3) AS r(k) WHERE edge_label = 'BelongTo'
), tags AS (
  SELECT ws, tag_id, count(DISTINCT src_id)::BIGINT AS posts, arg_max_null(name, (ts_ms, record_id)) AS name
  FROM uses GROUP BY ALL
), placed AS (
  SELECT *, row_number() OVER (PARTITION BY ws ORDER BY posts DESC, tag_id)::INTEGER AS position FROM tags
)
SELECT make_timestamp(n.ws * 1000) AS window_start, make_timestamp((n.ws + 21600000) * 1000) AS window_end,
       n.position, n.tag_id, n.name, n.posts, b.position AS previous_position
FROM placed n LEFT JOIN placed b ON b.ws = n.ws - 7200000 AND b.tag_id = n.tag_id
WHERE n.position <= 10
"""

STATION_BALANCE = TRIP_DECODED + """
, events AS (
  SELECT start_station_id AS station_id, start_ts AS ts, record_id, 0 AS arrival, start_station_name AS name FROM valid
  UNION ALL SELECT end_station_id, stop_ts, record_id, 1, end_station_name FROM valid
), names AS (
  SELECT station_id, arg_max(name, (ts, record_id, arrival)) AS name FROM events GROUP BY ALL
), hours AS (
  SELECT station_id, date_trunc('hour', ts) AS hour, sum(1 - arrival)::BIGINT AS departures, sum(arrival)::BIGINT AS arrivals
  FROM events GROUP BY ALL
)
SELECT station_id, hour, name, departures, arrivals,
       sum(arrivals - departures) OVER (PARTITION BY station_id ORDER BY hour)::BIGINT AS balance
FROM hours JOIN names USING (station_id)
"""

SNAPSHOT_CHANGES = f"""
WITH snap AS ({SNAPSHOT_EDGES})
SELECT coalesce(n.window_start, b.window_start + INTERVAL 2 HOUR) AS window_start,
  coalesce(n.window_end, b.window_end + INTERVAL 2 HOUR) AS window_end, coalesce(n.edge_id, b.edge_id) AS edge_id,
  CASE WHEN b.edge_id IS NULL THEN 'added' WHEN n.edge_id IS NULL THEN 'removed' ELSE 'updated' END AS change,
  coalesce(n.record_id, b.record_id) AS record_id, coalesce(n.ts, b.ts) AS ts, coalesce(n.edge_label, b.edge_label) AS edge_label,
  coalesce(n.src_id, b.src_id) AS src_id, coalesce(n.src_label, b.src_label) AS src_label,
  coalesce(n.dst_id, b.dst_id) AS dst_id, coalesce(n.dst_label, b.dst_label) AS dst_label
FROM snap n FULL JOIN snap b ON b.window_start = n.window_start - INTERVAL 2 HOUR AND b.edge_id = n.edge_id
WHERE n.record_id IS DISTINCT FROM b.record_id
"""

CUSTOM_WINDOW_FILTER = WITH_EDGES + f"""
, results AS ({SUMMARY_UNION})
SELECT window_start, window_end, src_label, edge_label, dst_label, cnt AS edge_count, s.seq
FROM results r JOIN settings s
  ON (s.valid_from IS NULL OR s.valid_from <= window_end - INTERVAL 1 MILLISECOND)
 AND (s.valid_to IS NULL OR window_end - INTERVAL 1 MILLISECOND < s.valid_to)
WHERE kind = 'edge'
  AND (coalesce(s.vertex_label, '') = '' OR contains(s.vertex_label, src_label) OR contains(s.vertex_label, dst_label))
  AND (coalesce(edge_label_filter, '') = '' OR contains(edge_label_filter, edge_label))
"""

SUMMARY_BACKFILL = f"""
WITH published AS ({STREAM_WINDOW_SUMMARY}), counted AS ({WINDOW_EDGE_SUMMARY}), last AS ({SOCIAL_DECODED} SELECT max(ts) AS ts FROM edges)
SELECT window_start, window_end, src_label, edge_label, dst_label, coalesce(p.edge_count, 0)::BIGINT AS published_count,
       c.edge_count, (c.edge_count - coalesce(p.edge_count, 0))::BIGINT AS missed
FROM counted c LEFT JOIN published p USING (window_start, window_end, src_label, edge_label, dst_label), last
WHERE window_end <= last.ts - INTERVAL 1 HOUR AND c.edge_count <> coalesce(p.edge_count, 0)
"""

BIKE_RELOCATIONS = TRIP_DECODED + """
, placed AS (
  SELECT record_id, bike_id, start_station_id, start_ts, end_station_id, stop_ts,
         row_number() OVER (PARTITION BY bike_id ORDER BY start_ts, record_id) AS n FROM valid
)
SELECT t.record_id, t.bike_id, b.end_station_id AS from_station, b.stop_ts AS left_at,
       t.start_station_id AS to_station, t.start_ts AS found_at
FROM placed t JOIN placed b ON b.bike_id = t.bike_id AND b.n = t.n - 1
WHERE b.end_station_id <> t.start_station_id AND t.start_ts >= b.stop_ts
"""

FOLLOW_SUGGESTIONS = SOCIAL_DECODED + """
, follows AS (
  SELECT DISTINCT src_id AS a, dst_id AS b FROM edges WHERE edge_label = 'Fans' AND src_id <> dst_id
), candidates AS (
  SELECT f.a AS user_id, g.b AS suggested_id, count(*)::BIGINT AS common,
         (SELECT count(*) FROM follows h WHERE h.b = g.b)::BIGINT AS followers
  FROM follows f JOIN follows g ON g.a = f.b
  WHERE g.b <> f.a AND NOT EXISTS (FROM follows k WHERE k.a = f.a AND k.b = g.b) GROUP BY ALL
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY common DESC, followers DESC, suggested_id)::INTEGER AS position,
       suggested_id, common, followers
FROM candidates QUALIFY position <= 10
"""

POST_REACH = SOCIAL_DECODED + f"""
, roots AS ({REPLY_THREAD_ROOTS}), made AS (
  SELECT dst_label AS label, dst_id AS id, arg_max(src_id, (ts_ms, record_id)) AS author
  FROM edges WHERE edge_label = 'Author' GROUP BY ALL
), takes AS (
  SELECT root_id AS post_id, 'Comment' AS label, comment_id AS id, depth, true AS reply,
    (SELECT max(ts) FROM edges WHERE edge_label = 'ReplyOf' AND src_label = 'Comment' AND src_id = comment_id) AS ts
  FROM roots WHERE root_id IS NOT NULL
  UNION ALL
  SELECT dst_id, src_label, src_id, NULL, false, ts FROM edges WHERE edge_label = 'Mentioned' AND dst_label = 'Weibo'
)
SELECT post_id, count(*) FILTER (reply) AS replies, max(depth) AS depth,
       count(DISTINCT (label, id)) FILTER (NOT reply) AS mentions, count(DISTINCT author) AS people,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM takes LEFT JOIN made USING (label, id) GROUP BY post_id
"""
