"""Reference SQL (DuckDB dialect) for the social-log jobs, used to test them.

Each constant states, over views named after the tables, what the job of
the same name returns.  The statements share one decoding step written
with DuckDB's JSON functions, independent of the Spark decoder.
"""

# Decoded social records: one row per record_id with every decoded field and
# the first failing check (``reason`` null for a valid edge).
SOCIAL_DECODED = r"""
WITH deliveries AS (
  SELECT record_id, any_value(log_time) AS log_time, any_value(value) AS value
  FROM social_log GROUP BY record_id
), obj AS (
  SELECT *, coalesce(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' END, false) AS is_obj
  FROM deliveries
), fields AS (
  SELECT record_id, log_time, value, is_obj,
    CASE WHEN is_obj THEN json_type(value, '$.id') END AS id_type,
    CASE WHEN is_obj THEN json_extract_string(value, '$.id') END AS edge_id,
    CASE WHEN is_obj THEN json_extract_string(value, '$.label') END AS edge_label,
    CASE WHEN is_obj THEN json_extract_string(value, '$.remark') END AS remark,
    CASE WHEN is_obj THEN json_type(value, '$.timestamp') END AS ts_type,
    CASE WHEN is_obj THEN json_extract_string(value, '$.timestamp') END AS ts_text,
    CASE WHEN is_obj THEN
      CASE json_type(value, '$.source')
        WHEN 'OBJECT' THEN json_extract(value, '$.source')
        WHEN 'VARCHAR' THEN CASE WHEN json_valid(json_extract_string(value, '$.source')) THEN
          CASE WHEN json_type(json_extract_string(value, '$.source')) = 'OBJECT'
               THEN json_extract_string(value, '$.source')::JSON END END
      END END AS src,
    CASE WHEN is_obj THEN
      CASE json_type(value, '$.target')
        WHEN 'OBJECT' THEN json_extract(value, '$.target')
        WHEN 'VARCHAR' THEN CASE WHEN json_valid(json_extract_string(value, '$.target')) THEN
          CASE WHEN json_type(json_extract_string(value, '$.target')) = 'OBJECT'
               THEN json_extract_string(value, '$.target')::JSON END END
      END END AS dst
  FROM obj
), typed AS (
  SELECT *,
    CASE WHEN remark = 'Weibo' THEN 'Weibo' ELSE 'Comment' END AS x,
    TRY_CAST(ts_text AS BIGINT) AS ts_ms,
    coalesce(ts_type IN ('UBIGINT', 'BIGINT')
             OR (ts_type = 'VARCHAR' AND regexp_full_match(ts_text, '-?[0-9]+')), false) AS ts_int
  FROM fields
), decoded AS (
  SELECT *,
    CASE
      WHEN value IS NULL THEN 'null_value'
      WHEN NOT is_obj THEN 'bad_json'
      WHEN coalesce(id_type, '') <> 'VARCHAR' OR edge_id = '' THEN 'missing_id'
      WHEN coalesce(edge_label NOT IN ('Fans', 'At', 'Author', 'ReplyOf', 'BelongTo', 'Mentioned'), true)
        THEN 'unknown_relation'
      WHEN src IS NULL OR dst IS NULL
        OR coalesce(json_type(src, '$.id'), '') <> 'VARCHAR' OR json_extract_string(src, '$.id') = ''
        OR coalesce(json_type(dst, '$.id'), '') <> 'VARCHAR' OR json_extract_string(dst, '$.id') = ''
        THEN 'bad_endpoint'
      WHEN NOT ts_int OR ts_ms IS NULL OR ts_ms < -9223372036854775 OR ts_ms > 9223372036854775
        THEN 'bad_timestamp'
    END AS reason,
    CASE edge_label WHEN 'Fans' THEN 'User' WHEN 'At' THEN x WHEN 'Author' THEN 'User'
      WHEN 'ReplyOf' THEN 'Comment' WHEN 'BelongTo' THEN 'Weibo' WHEN 'Mentioned' THEN x END AS src_type,
    CASE edge_label WHEN 'Fans' THEN 'User' WHEN 'At' THEN 'User' WHEN 'Author' THEN x
      WHEN 'ReplyOf' THEN x WHEN 'BelongTo' THEN 'Tag' WHEN 'Mentioned' THEN 'Weibo' END AS dst_type
  FROM typed
), edges AS (
  SELECT record_id, edge_id, edge_label, remark, make_timestamp(ts_ms * 1000) AS ts, 1::BIGINT AS edge_count,
    json_extract_string(src, '$.id') AS src_id,
    coalesce(json_extract_string(src, '$.label'), src_type) AS src_label,
    json_extract_string(dst, '$.id') AS dst_id,
    coalesce(json_extract_string(dst, '$.label'), dst_type) AS dst_label,
    ts_ms, src_type, dst_type, src, dst
  FROM decoded WHERE reason IS NULL
)
"""

# Window starts of the 6-hour, 2-hour-slide report windows around ``t_ms``.
_REPORT_WINDOWS = """
  (SELECT e.*, (e.t_ms - ((e.t_ms % 7200000) + 7200000) % 7200000) - k * 7200000 AS ws
   FROM {src} e, range(0, 3) AS r(k)) w
"""


def _windowed(src: str) -> str:
    return _REPORT_WINDOWS.format(src=src)


SOCIAL_EDGES = SOCIAL_DECODED + """
SELECT record_id, edge_id, edge_label, remark, ts, edge_count, src_id, src_label, dst_id, dst_label FROM edges
"""

SOCIAL_REJECTS = SOCIAL_DECODED + """
SELECT record_id, make_timestamp(epoch_us(log_time)) AS log_time, reason, value FROM decoded
WHERE reason IS NOT NULL
"""

SOCIAL_ENDPOINT_TYPES = SOCIAL_DECODED + """
SELECT record_id, edge_label, remark, src_type, dst_type FROM edges
"""

FLAT_EDGES = SOCIAL_DECODED + """
SELECT record_id, edge_id, edge_label, src_id, src_label, dst_id, dst_label, ts FROM edges
"""

EDGE_ENDPOINTS = SOCIAL_DECODED + """
SELECT record_id, 'source' AS role, edge_id, src_id AS vertex_id, src_label AS vertex_label, ts FROM edges
UNION ALL
SELECT record_id, 'target' AS role, edge_id, dst_id AS vertex_id, dst_label AS vertex_label, ts FROM edges
"""

FILTER_VERTEX_LABELS = SOCIAL_DECODED + """
SELECT record_id, edge_label, src_label, dst_label FROM edges
WHERE src_label IN ('Tag', 'Comment') OR dst_label IN ('Tag', 'Comment')
"""

FILTER_EDGE_LABELS = SOCIAL_DECODED + """
SELECT record_id, edge_label, src_label, dst_label FROM edges WHERE edge_label IN ('At', 'Author', 'Fans')
"""

WINDOW_EDGE_SUMMARY = SOCIAL_DECODED + """
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 21600000) * 1000) AS window_end,
       src_label, edge_label, dst_label, count(*)::BIGINT AS edge_count
FROM """ + _windowed("(SELECT ts_ms AS t_ms, src_label, edge_label, dst_label FROM edges)") + """
WHERE ws + 21600000 > t_ms
GROUP BY ALL
"""

WINDOW_VERTEX_SUMMARY = SOCIAL_DECODED + """
, ends AS (SELECT ts_ms AS t_ms, src_label AS vertex_label FROM edges
           UNION ALL SELECT ts_ms, dst_label FROM edges)
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 21600000) * 1000) AS window_end,
       vertex_label, count(*)::BIGINT AS occurrences
FROM """ + _windowed("ends") + """
WHERE ws + 21600000 > t_ms
GROUP BY ALL
"""

SLIDING_WINDOW_EDGES = SOCIAL_DECODED + """
SELECT record_id, edge_id, ts, make_timestamp(ws * 1000) AS window_start,
       make_timestamp((ws + 30000) * 1000) AS window_end
FROM (SELECT e.*, (e.ts_ms - ((e.ts_ms % 10000) + 10000) % 10000) - k * 10000 AS ws
      FROM edges e, range(0, 3) AS r(k))
WHERE ws + 30000 > ts_ms
"""

# Relation counts merged for display, then the source of self-loop relations split off.
_MERGED = """
, summary AS (
  SELECT ws, src_label, edge_label, dst_label, count(*)::BIGINT AS edge_count
  FROM """ + _windowed("(SELECT ts_ms AS t_ms, src_label, edge_label, dst_label FROM edges)") + """
  WHERE ws + 21600000 > t_ms GROUP BY ALL
), merged AS (
  SELECT ws,
    CASE WHEN edge_label = 'At' THEN dst_label ELSE src_label END AS src_label,
    CASE WHEN edge_label IN ('At', 'Author') THEN 'At | Author' ELSE edge_label END AS edge_label,
    CASE WHEN edge_label = 'At' THEN src_label ELSE dst_label END AS dst_label,
    sum(edge_count)::BIGINT AS edge_count
  FROM summary GROUP BY ALL
), split AS (
  SELECT ws,
    CASE WHEN edge_label = 'Fans' OR (edge_label = 'Mentioned' AND src_label = 'Weibo')
         THEN src_label || '1' ELSE src_label END AS src_id,
    src_label, edge_label, dst_label AS dst_id, dst_label, edge_count
  FROM merged
)
"""

MERGE_RELATIONS = SOCIAL_DECODED + _MERGED + """
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 21600000) * 1000) AS window_end,
       src_label, edge_label, dst_label, edge_count FROM merged
"""

SPLIT_SELF_LOOPS = SOCIAL_DECODED + _MERGED + """
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 21600000) * 1000) AS window_end,
       src_id, src_label, edge_label, dst_id, dst_label, edge_count FROM split
"""

SUMMARY_GRAPH = SOCIAL_DECODED + _MERGED + """
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 21600000) * 1000) AS window_end,
       vertex_id, vertex_label, sum(w)::BIGINT AS weight
FROM (SELECT ws, src_id AS vertex_id, src_label AS vertex_label, edge_count AS w FROM split
      UNION ALL SELECT ws, dst_id, dst_label, edge_count FROM split)
GROUP BY ALL
"""

SNAPSHOT_EDGES = SOCIAL_DECODED + """
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 21600000) * 1000) AS window_end,
       edge_id, arg_max_null(record_id, (t_ms, record_id)) AS record_id,
       arg_max_null(ts, (t_ms, record_id)) AS ts, arg_max_null(edge_label, (t_ms, record_id)) AS edge_label,
       arg_max_null(remark, (t_ms, record_id)) AS remark, arg_max_null(src_id, (t_ms, record_id)) AS src_id,
       arg_max_null(src_label, (t_ms, record_id)) AS src_label, arg_max_null(dst_id, (t_ms, record_id)) AS dst_id,
       arg_max_null(dst_label, (t_ms, record_id)) AS dst_label
FROM """ + _windowed("(SELECT ts_ms AS t_ms, * FROM edges)") + """
WHERE ws + 21600000 > t_ms
GROUP BY ws, edge_id
"""

SNAPSHOT_SIZE = SOCIAL_DECODED + """
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 21600000) * 1000) AS window_end,
       count(DISTINCT edge_id)::BIGINT AS edge_total
FROM """ + _windowed("(SELECT ts_ms AS t_ms, edge_id FROM edges)") + """
WHERE ws + 21600000 > t_ms
GROUP BY ws
"""

WEIGHTED_BATCHES = SOCIAL_DECODED.replace("WITH deliveries", "WITH RECURSIVE deliveries", 1) + """
, summary AS (
  SELECT ws, src_label, edge_label, dst_label, count(*)::BIGINT AS edge_count,
         row_number() OVER (PARTITION BY ws ORDER BY src_label NULLS FIRST, edge_label NULLS FIRST,
                            dst_label NULLS FIRST) AS rn
  FROM """ + _windowed("(SELECT ts_ms AS t_ms, src_label, edge_label, dst_label FROM edges)") + """
  WHERE ws + 21600000 > t_ms GROUP BY ws, src_label, edge_label, dst_label
), walk AS (
  SELECT ws, rn, src_label, edge_label, dst_label, edge_count,
         0::BIGINT AS batch, CASE WHEN edge_count >= 100 THEN 0 ELSE edge_count END AS total,
         CASE WHEN edge_count >= 100 THEN 1 ELSE 0 END::BIGINT AS next_batch
  FROM summary WHERE rn = 1
  UNION ALL
  SELECT s.ws, s.rn, s.src_label, s.edge_label, s.dst_label, s.edge_count,
         w.next_batch,
         CASE WHEN w.total + s.edge_count >= 100 THEN 0 ELSE w.total + s.edge_count END,
         w.next_batch + CASE WHEN w.total + s.edge_count >= 100 THEN 1 ELSE 0 END
  FROM walk w JOIN summary s ON s.ws = w.ws AND s.rn = w.rn + 1
)
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 21600000) * 1000) AS window_end,
       src_label, edge_label, dst_label, edge_count, batch
FROM walk
"""

SOCIAL_VERTICES = SOCIAL_DECODED + """
, sides AS (
  SELECT record_id, 'source' AS role, src_id AS vertex_id, src_label AS vertex_label, src_type AS vertex_type,
         src AS ep FROM edges
  UNION ALL
  SELECT record_id, 'target', dst_id, dst_label, dst_type, dst FROM edges
)
SELECT record_id, role, vertex_id, vertex_label, vertex_type,
  json_extract_string(ep, '$.name') AS name,
  CASE WHEN vertex_type = 'User' THEN json_extract_string(ep, '$.city') END AS city,
  CASE WHEN vertex_type = 'User' AND regexp_full_match(coalesce(json_extract_string(ep, '$.age'), ''), '[+-]?[0-9]+')
       AND json_type(ep, '$.age') IN ('UBIGINT', 'BIGINT', 'VARCHAR')
       THEN TRY_CAST(json_extract_string(ep, '$.age') AS INTEGER) END AS age,
  CASE WHEN vertex_type = 'User' THEN json_extract_string(ep, '$.gender') END AS gender,
  CASE WHEN vertex_type IN ('Weibo', 'Comment') THEN json_extract_string(ep, '$.agent') END AS agent,
  CASE WHEN vertex_type = 'Tag' THEN json_extract_string(ep, '$.desc') END AS des
FROM sides
"""
