"""Reference SQL (DuckDB dialect) for ingest, registry, thread and replay jobs, used to test them."""

from edgestream.plans.control_sql import CONTROL_BODY, WITH_EDGES
from edgestream.plans.social_sql import SOCIAL_DECODED, SOCIAL_EDGES
from edgestream.plans.trips_sql import TRIP_DECODED, TRIP_EDGES

LOG_RECORDS = """
SELECT record_id, log_partition, log_offset, make_timestamp(epoch_us(log_time)) AS log_time, value FROM social_log
"""

LINE_RECORDS = "SELECT value FROM trip_log"

SOCIAL_INGEST = SOCIAL_EDGES
EDGES_BY_LABEL_LAYOUT = SOCIAL_EDGES
TRIP_INGEST = TRIP_EDGES

SUMMARY_UNION = SOCIAL_DECODED + """
, w AS (
  SELECT e.*, (e.ts_ms - ((e.ts_ms % 7200000) + 7200000) % 7200000) - k * 7200000 AS ws
  FROM edges e, range(0, 3) AS r(k)
), inw AS (SELECT * FROM w WHERE ws + 21600000 > ts_ms)
SELECT 'edge' AS kind, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 21600000) * 1000) AS window_end,
       src_label, edge_label, dst_label, NULL::VARCHAR AS vertex_label, count(*)::BIGINT AS cnt
FROM inw GROUP BY ws, src_label, edge_label, dst_label
UNION ALL
SELECT 'vertex', make_timestamp(ws * 1000), make_timestamp((ws + 21600000) * 1000), NULL, NULL, NULL,
       vertex_label, count(*)::BIGINT
FROM (SELECT ws, src_label AS vertex_label FROM inw UNION ALL SELECT ws, dst_label FROM inw)
GROUP BY ws, vertex_label
"""

SUMMARY_EDGES_ONLY = SOCIAL_DECODED + """
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 21600000) * 1000) AS window_end,
       src_label, edge_label, dst_label, count(*)::BIGINT AS edge_count
FROM (SELECT e.*, (e.ts_ms - ((e.ts_ms % 7200000) + 7200000) % 7200000) - k * 7200000 AS ws
      FROM edges e, range(0, 3) AS r(k))
WHERE ws + 21600000 > ts_ms GROUP BY ALL
"""

_VERTEX_OCCURRENCES = """
, occ AS (
  SELECT record_id, 'source' AS role, 0 AS r, edge_id, ts, ts_ms, src_id AS vertex_id, src_label AS vertex_label,
         src_type AS vertex_type, src AS ep FROM edges
  UNION ALL
  SELECT record_id, 'target', 1, edge_id, ts, ts_ms, dst_id, dst_label, dst_type, dst FROM edges
), attrs AS (
  SELECT *, json_extract_string(ep, '$.name') AS name,
    CASE WHEN vertex_type = 'User' THEN json_extract_string(ep, '$.city') END AS city,
    CASE WHEN vertex_type = 'User' AND regexp_full_match(coalesce(json_extract_string(ep, '$.age'), ''), '[+-]?[0-9]+')
         AND json_type(ep, '$.age') IN ('UBIGINT', 'BIGINT', 'VARCHAR')
         THEN TRY_CAST(json_extract_string(ep, '$.age') AS INTEGER) END AS age,
    CASE WHEN vertex_type = 'User' THEN json_extract_string(ep, '$.gender') END AS gender,
    CASE WHEN vertex_type IN ('Weibo', 'Comment') THEN json_extract_string(ep, '$.agent') END AS agent,
    CASE WHEN vertex_type = 'Tag' THEN json_extract_string(ep, '$.desc') END AS des
  FROM occ
)
"""

VERTEX_REGISTRY_MERGE = SOCIAL_DECODED + _VERTEX_OCCURRENCES + """
SELECT vertex_label, vertex_id,
  arg_max_null(vertex_type, (ts_ms, edge_id, r, record_id)) AS vertex_type,
  arg_max_null(name, (ts_ms, edge_id, r, record_id)) AS name, arg_max_null(city, (ts_ms, edge_id, r, record_id)) AS city,
  arg_max_null(age, (ts_ms, edge_id, r, record_id)) AS age, arg_max_null(gender, (ts_ms, edge_id, r, record_id)) AS gender,
  arg_max_null(agent, (ts_ms, edge_id, r, record_id)) AS agent, arg_max_null(des, (ts_ms, edge_id, r, record_id)) AS des,
  min(ts) AS first_seen, max(ts) AS last_seen, count(*)::BIGINT AS occurrences
FROM attrs GROUP BY vertex_label, vertex_id
"""

SNAPSHOT_VERTICES = SOCIAL_DECODED + _VERTEX_OCCURRENCES + """
, w AS (
  SELECT a.*, (a.ts_ms - ((a.ts_ms % 7200000) + 7200000) % 7200000) - k * 7200000 AS ws
  FROM attrs a, range(0, 3) AS rr(k)
)
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 21600000) * 1000) AS window_end,
  vertex_label, vertex_id,
  arg_max_null(vertex_type, (ts_ms, edge_id, r, record_id)) AS vertex_type,
  arg_max_null(name, (ts_ms, edge_id, r, record_id)) AS name, arg_max_null(city, (ts_ms, edge_id, r, record_id)) AS city,
  arg_max_null(age, (ts_ms, edge_id, r, record_id)) AS age, arg_max_null(gender, (ts_ms, edge_id, r, record_id)) AS gender,
  arg_max_null(agent, (ts_ms, edge_id, r, record_id)) AS agent, arg_max_null(des, (ts_ms, edge_id, r, record_id)) AS des
FROM w WHERE ws + 21600000 > ts_ms GROUP BY ws, vertex_label, vertex_id
"""

EDGE_REGISTRY_MERGE = SOCIAL_DECODED + """
SELECT edge_id, arg_max_null(record_id, (ts_ms, record_id)) AS record_id, arg_max_null(ts, (ts_ms, record_id)) AS ts,
  arg_max_null(edge_label, (ts_ms, record_id)) AS edge_label, arg_max_null(remark, (ts_ms, record_id)) AS remark,
  arg_max_null(src_id, (ts_ms, record_id)) AS src_id, arg_max_null(src_label, (ts_ms, record_id)) AS src_label,
  arg_max_null(dst_id, (ts_ms, record_id)) AS dst_id, arg_max_null(dst_label, (ts_ms, record_id)) AS dst_label,
  count(*)::BIGINT AS versions, min(ts) AS first_ts
FROM edges GROUP BY edge_id
"""

SNAPSHOT_BATCHES = SOCIAL_DECODED + """
, latest AS (
  SELECT ws, edge_id, arg_max_null(ts_ms, (ts_ms, record_id)) AS t
  FROM (SELECT e.*, (e.ts_ms - ((e.ts_ms % 7200000) + 7200000) % 7200000) - k * 7200000 AS ws
        FROM edges e, range(0, 3) AS r(k))
  WHERE ws + 21600000 > ts_ms GROUP BY ws, edge_id
)
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 21600000) * 1000) AS window_end, edge_id,
       ((row_number() OVER (PARTITION BY ws ORDER BY t, edge_id) - 1) // 100)::BIGINT AS batch
FROM latest
"""

REPLY_THREAD_ROOTS = SOCIAL_DECODED.replace("WITH deliveries", "WITH RECURSIVE deliveries", 1) + """
, parents AS (
  SELECT src_id AS comment_id, arg_max_null(dst_id, (ts_ms, record_id)) AS parent_id,
         arg_max_null(dst_label, (ts_ms, record_id)) AS parent_label
  FROM edges WHERE edge_label = 'ReplyOf' AND src_label = 'Comment' GROUP BY src_id
), walk AS (
  SELECT comment_id, parent_id AS node, parent_label AS label, 1 AS depth FROM parents
  UNION ALL
  SELECT w.comment_id, p.parent_id, p.parent_label, w.depth + 1
  FROM walk w JOIN parents p ON p.comment_id = w.node
  WHERE w.label = 'Comment' AND w.depth <= (SELECT count(*) FROM parents)
)
SELECT p.comment_id, p.parent_id, p.parent_label, r.node AS root_id, r.depth::INTEGER AS depth
FROM parents p LEFT JOIN (SELECT comment_id, node, depth FROM walk WHERE label = 'Weibo') r USING (comment_id)
"""

CARRY_FORWARD_CONTROL = WITH_EDGES + """
, stamped AS (
  SELECT e.record_id, e.edge_label, e.ts, e.edge_id,
         CASE WHEN e.record_id % 10 = 0 THEN s.seq END AS seq
  FROM edges e JOIN settings s
    ON (s.valid_from IS NULL OR s.valid_from <= e.ts) AND (s.valid_to IS NULL OR e.ts < s.valid_to)
)
SELECT record_id, edge_label, seq IS NOT NULL AS stamped,
  coalesce(last_value(seq IGNORE NULLS) OVER (PARTITION BY edge_label ORDER BY ts, edge_id, record_id
                                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0)::BIGINT
    AS carried_seq
FROM stamped
"""

INGEST_QUALITY_REPORT = SOCIAL_DECODED + ", " + CONTROL_BODY + """
, sdeliv AS (SELECT record_id, count(*) AS n FROM social_log GROUP BY record_id)
, cdeliv AS (SELECT record_id, count(*) AS n FROM control_log GROUP BY record_id)
SELECT 'social' AS source, coalesce(reason, 'ok') AS outcome, count(*)::BIGINT AS records, sum(n)::BIGINT AS deliveries
FROM decoded JOIN sdeliv USING (record_id) GROUP BY ALL
UNION ALL
SELECT 'control', coalesce(reason, 'ok'), count(*)::BIGINT, sum(n)::BIGINT
FROM creason JOIN cdeliv USING (record_id) GROUP BY ALL
"""

INGEST_QUALITY_TRIPS = TRIP_DECODED + """
, tdeliv AS (SELECT record_id, count(*) AS n FROM trip_log GROUP BY record_id)
SELECT 'trip' AS source, coalesce(reason, 'ok') AS outcome, count(*)::BIGINT AS records, sum(n)::BIGINT AS deliveries
FROM trips JOIN tdeliv USING (record_id) GROUP BY ALL
"""

# Hourly replay: the first delivery's arrival hour, per-hour event-time maxima
# and the watermark at the start of each hour's batch.
_REPLAY = """
, firsts AS (
  SELECT record_id, date_trunc('hour', make_timestamp(epoch_us(arg_min(log_time, (log_time, log_offset)))))
         AS batch_hour
  FROM social_log GROUP BY record_id
), hours AS (
  SELECT DISTINCT date_trunc('hour', make_timestamp(epoch_us(log_time))) AS batch_hour FROM social_log
), maxima AS (
  SELECT f.batch_hour, max(e.ts) AS batch_max FROM edges e JOIN firsts f USING (record_id) GROUP BY ALL
), progress AS (
  SELECT h.batch_hour,
    max(m.batch_max) OVER (ORDER BY h.batch_hour ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS max_ts,
    max(m.batch_max) OVER (ORDER BY h.batch_hour ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
  FROM hours h LEFT JOIN maxima m USING (batch_hour)
)
"""

STREAM_WATERMARK = SOCIAL_DECODED + _REPLAY + """
SELECT batch_hour, max_ts, max_ts - INTERVAL 1 MILLISECOND AS watermark FROM progress
"""

STREAM_LATE_EDGES = SOCIAL_DECODED + _REPLAY + """
, arrivals AS (
  SELECT e.record_id, e.ts, e.ts_ms, p.prev_max FROM edges e JOIN firsts f USING (record_id)
  JOIN progress p USING (batch_hour)
), w AS (
  SELECT a.*, (ts_ms - ((ts_ms % 10000) + 10000) % 10000) - k * 10000 AS ws FROM arrivals a, range(0, 3) AS r(k)
)
SELECT record_id, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 30000) * 1000) AS window_end, ts
FROM w WHERE ws + 30000 > ts_ms AND make_timestamp((ws + 30000) * 1000) <= prev_max
"""

STREAM_WINDOW_SUMMARY = SOCIAL_DECODED + _REPLAY + """
, arrivals AS (
  SELECT e.*, p.prev_max - INTERVAL 1 HOUR AS wm FROM edges e JOIN firsts f USING (record_id)
  JOIN progress p USING (batch_hour)
), w AS (
  SELECT a.*, (ts_ms - ((ts_ms % 7200000) + 7200000) % 7200000) - k * 7200000 AS ws
  FROM arrivals a, range(0, 3) AS r(k)
), counted AS (
  SELECT * FROM w WHERE ws + 21600000 > ts_ms AND (wm IS NULL OR make_timestamp((ws + 21600000) * 1000) > wm)
)
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 21600000) * 1000) AS window_end,
       src_label, edge_label, dst_label, count(*)::BIGINT AS edge_count
FROM counted
WHERE make_timestamp((ws + 21600000) * 1000) <= (SELECT max(ts) FROM edges) - INTERVAL 1 HOUR
GROUP BY ALL
"""

STREAM_SUMMARY_RESTART = STREAM_WINDOW_SUMMARY
STREAM_SOCIAL_INGEST = SOCIAL_EDGES

# All three sources in one statement.
INGEST_QUALITY = (SOCIAL_DECODED + ", " + CONTROL_BODY + TRIP_DECODED.replace("\nWITH lines AS", "\n, lines AS", 1)
                  + """
, sdeliv AS (SELECT record_id, count(*) AS n FROM social_log GROUP BY record_id)
, cdeliv AS (SELECT record_id, count(*) AS n FROM control_log GROUP BY record_id)
, tdeliv AS (SELECT record_id, count(*) AS n FROM trip_log GROUP BY record_id)
SELECT 'social' AS source, coalesce(reason, 'ok') AS outcome, count(*)::BIGINT AS records, sum(n)::BIGINT AS deliveries
FROM decoded JOIN sdeliv USING (record_id) GROUP BY ALL
UNION ALL
SELECT 'control', coalesce(reason, 'ok'), count(*)::BIGINT, sum(n)::BIGINT
FROM creason JOIN cdeliv USING (record_id) GROUP BY ALL
UNION ALL
SELECT 'trip', coalesce(reason, 'ok'), count(*)::BIGINT, sum(n)::BIGINT
FROM trips JOIN tdeliv USING (record_id) GROUP BY ALL
""")

STREAM_TRIP_WINDOW_SUMMARY = TRIP_DECODED + """
, firsts AS (
  SELECT record_id, date_trunc('hour', make_timestamp(epoch_us(arg_min(log_time, (log_time, log_offset)))))
         AS batch_hour
  FROM trip_log GROUP BY record_id
), hours AS (
  SELECT DISTINCT date_trunc('hour', make_timestamp(epoch_us(log_time))) AS batch_hour FROM trip_log
), maxima AS (
  SELECT f.batch_hour, max(e.ts) AS batch_max FROM tedges e JOIN firsts f USING (record_id) GROUP BY ALL
), progress AS (
  SELECT h.batch_hour,
    max(m.batch_max) OVER (ORDER BY h.batch_hour ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
  FROM hours h LEFT JOIN maxima m USING (batch_hour)
), w AS (
  SELECT e.*, epoch_ms(e.ts) AS t_ms, p.prev_max - INTERVAL 3 DAY AS wm,
         (epoch_ms(e.ts) - ((epoch_ms(e.ts) % 7200000) + 7200000) % 7200000) - k * 7200000 AS ws
  FROM tedges e JOIN firsts f USING (record_id) JOIN progress p USING (batch_hour), range(0, 3) AS r(k)
)
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 21600000) * 1000) AS window_end,
       src_label, edge_label, dst_label, count(*)::BIGINT AS edge_count
FROM w
WHERE ws + 21600000 > t_ms AND (wm IS NULL OR make_timestamp((ws + 21600000) * 1000) > wm)
  AND make_timestamp((ws + 21600000) * 1000) <= (SELECT max(ts) FROM tedges) - INTERVAL 3 DAY
GROUP BY ALL
"""
