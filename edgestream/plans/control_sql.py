"""Reference SQL (DuckDB dialect) for the control-log jobs, used to test them."""

from edgestream.plans.social_sql import SOCIAL_DECODED

# Decoded control messages and the settings timeline; a CTE list that a
# statement continues after ``WITH`` (or after a comma).
CONTROL_BODY = r"""
msgs AS (
  SELECT record_id, any_value(log_time) AS log_time, any_value(value) AS value FROM control_log GROUP BY record_id
), cobj AS (
  SELECT *, coalesce(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' END, false) AS is_obj FROM msgs
), cf AS (
  SELECT record_id, make_timestamp(epoch_us(log_time)) AS log_time, value, is_obj,
    CASE WHEN is_obj THEN json_type(value, '$.windowSize') END AS ws_t,
    CASE WHEN is_obj THEN json_extract_string(value, '$.windowSize') END AS ws_s,
    CASE WHEN is_obj THEN json_type(value, '$.slideSize') END AS ss_t,
    CASE WHEN is_obj THEN json_extract_string(value, '$.slideSize') END AS ss_s,
    CASE WHEN is_obj THEN json_type(value, '$.vertexLabel') END AS vl_t,
    CASE WHEN is_obj THEN json_extract_string(value, '$.vertexLabel') END AS vl_s,
    CASE WHEN is_obj THEN json_type(value, '$.edgeLabel') END AS el_t,
    CASE WHEN is_obj THEN json_extract_string(value, '$.edgeLabel') END AS el_s,
    CASE WHEN is_obj THEN json_type(value, '$.withGrouping') END AS g_t,
    CASE WHEN is_obj THEN json_extract_string(value, '$.withGrouping') END AS g_s,
    CASE WHEN is_obj THEN json_type(value, '$.timestamp') END AS t_t,
    CASE WHEN is_obj THEN json_extract_string(value, '$.timestamp') END AS t_s
  FROM cobj
), ctext AS (
  SELECT *,
    CASE WHEN ws_t = 'VARCHAR' THEN ws_s END AS window_text,
    CASE WHEN ss_t = 'VARCHAR' THEN ss_s END AS slide_text,
    CASE WHEN vl_t = 'VARCHAR' THEN vl_s END AS vertex_text,
    CASE WHEN el_t = 'VARCHAR' THEN el_s END AS edge_text
  FROM cf
), cdur AS (
  SELECT *,
    CASE WHEN regexp_full_match(window_text, '[0-9]+\.[A-Za-z]+') THEN
      TRY_CAST(TRY_CAST(regexp_extract(window_text, '^([0-9]+)', 1) AS HUGEINT) *
        CASE upper(regexp_extract(window_text, '\.([A-Za-z]+)$', 1))
          WHEN 'DAYS' THEN 86400000 WHEN 'HOURS' THEN 3600000 WHEN 'MINUTES' THEN 60000
          WHEN 'SECONDS' THEN 1000 WHEN 'MILLISECONDS' THEN 1 END
        // CASE upper(regexp_extract(window_text, '\.([A-Za-z]+)$', 1))
          WHEN 'MICROSECONDS' THEN 1000 WHEN 'NANOSECONDS' THEN 1000000 ELSE 1 END AS BIGINT) END AS size_raw,
    CASE WHEN upper(regexp_extract(window_text, '\.([A-Za-z]+)$', 1)) IN ('MICROSECONDS', 'NANOSECONDS')
          AND regexp_full_match(window_text, '[0-9]+\.[A-Za-z]+')
         THEN TRY_CAST(TRY_CAST(regexp_extract(window_text, '^([0-9]+)', 1) AS HUGEINT)
              // CASE upper(regexp_extract(window_text, '\.([A-Za-z]+)$', 1)) WHEN 'MICROSECONDS' THEN 1000
                 ELSE 1000000 END AS BIGINT) END AS size_sub,
    CASE WHEN regexp_full_match(slide_text, '[0-9]+\.[A-Za-z]+') THEN
      TRY_CAST(TRY_CAST(regexp_extract(slide_text, '^([0-9]+)', 1) AS HUGEINT) *
        CASE upper(regexp_extract(slide_text, '\.([A-Za-z]+)$', 1))
          WHEN 'DAYS' THEN 86400000 WHEN 'HOURS' THEN 3600000 WHEN 'MINUTES' THEN 60000
          WHEN 'SECONDS' THEN 1000 WHEN 'MILLISECONDS' THEN 1 END AS BIGINT) END AS slide_raw,
    CASE WHEN upper(regexp_extract(slide_text, '\.([A-Za-z]+)$', 1)) IN ('MICROSECONDS', 'NANOSECONDS')
          AND regexp_full_match(slide_text, '[0-9]+\.[A-Za-z]+')
         THEN TRY_CAST(TRY_CAST(regexp_extract(slide_text, '^([0-9]+)', 1) AS HUGEINT)
              // CASE upper(regexp_extract(slide_text, '\.([A-Za-z]+)$', 1)) WHEN 'MICROSECONDS' THEN 1000
                 ELSE 1000000 END AS BIGINT) END AS slide_sub
  FROM ctext
), cmsg AS (
  SELECT *, coalesce(size_sub, size_raw) AS size_ms, coalesce(slide_sub, slide_raw) AS slide_ms,
    TRY_CAST(t_s AS BIGINT) AS ts_ms,
    coalesce(g_t = 'BOOLEAN' AND g_s = 'true', false) OR coalesce(g_t = 'VARCHAR' AND lower(g_s) = 'true', false)
      AS with_grouping
  FROM cdur
), creason AS (
  SELECT *,
    CASE
      WHEN NOT is_obj THEN 'bad_json'
      WHEN (coalesce(ws_t, 'NULL') <> 'NULL' AND NOT coalesce(size_ms > 0, false))
        OR (coalesce(ss_t, 'NULL') <> 'NULL' AND NOT coalesce(slide_ms > 0, false)) THEN 'bad_duration'
      WHEN coalesce(g_t, 'NULL') <> 'NULL' AND NOT (g_t = 'BOOLEAN'
        OR (g_t = 'VARCHAR' AND lower(g_s) IN ('true', 'false'))) THEN 'bad_grouping'
      WHEN coalesce(t_t, 'NULL') <> 'NULL' AND NOT ((t_t IN ('UBIGINT', 'BIGINT')
        OR (t_t = 'VARCHAR' AND regexp_full_match(t_s, '-?[0-9]+')))
        AND ts_ms BETWEEN -9223372036854775 AND 9223372036854775) THEN 'bad_timestamp'
    END AS reason
  FROM cmsg
), cvalid AS (
  SELECT record_id AS seq,
    coalesce(make_timestamp(ts_ms * 1000), log_time) AS valid_from,
    coalesce(size_ms, 30000) AS size_ms, coalesce(slide_ms, 10000) AS slide_ms,
    CASE WHEN vertex_text <> 'null' THEN vertex_text END AS vertex_label,
    CASE WHEN edge_text <> 'null' THEN edge_text END AS edge_label_filter,
    with_grouping, coalesce(window_text, '30.seconds') AS window_text,
    coalesce(slide_text, '10.seconds') AS slide_text
  FROM creason WHERE reason IS NULL
  UNION ALL
  SELECT 0, NULL::TIMESTAMP, 30000, 10000, NULL, NULL, false, '30.seconds', '10.seconds'
), settings AS (
  SELECT seq, valid_from,
    lead(valid_from) OVER (ORDER BY valid_from ASC NULLS FIRST, seq) AS valid_to,
    size_ms::BIGINT AS size_ms, slide_ms::BIGINT AS slide_ms, vertex_label, edge_label_filter,
    CASE WHEN vertex_label IS NULL OR regexp_replace(vertex_label, ',+$', '') = '' THEN []::VARCHAR[]
         ELSE string_split(regexp_replace(vertex_label, ',+$', ''), ',') END AS vertex_labels,
    CASE WHEN edge_label_filter IS NULL OR regexp_replace(edge_label_filter, ',+$', '') = '' THEN []::VARCHAR[]
         ELSE string_split(regexp_replace(edge_label_filter, ',+$', ''), ',') END AS edge_labels,
    with_grouping,
    concat_ws('-', slide_text, window_text, coalesce(vertex_label, 'null'), coalesce(edge_label_filter, 'null'),
              CASE WHEN with_grouping THEN 'Grouping' ELSE 'NoGrouping' END) AS version
  FROM cvalid
)
"""

CONTROL_ONLY = "WITH " + CONTROL_BODY
WITH_EDGES = SOCIAL_DECODED + ", " + CONTROL_BODY

SETTINGS_COLUMNS = ("seq, valid_from, valid_to, size_ms, slide_ms, vertex_label, edge_label_filter, "
                    "vertex_labels, edge_labels, with_grouping, version")

CONTROL_NORMALIZE = CONTROL_ONLY + f"SELECT {SETTINGS_COLUMNS} FROM settings"

CONTROL_DURATIONS = CONTROL_ONLY + """
SELECT record_id, window_text, slide_text, size_ms, slide_ms FROM cmsg WHERE is_obj
"""

CONTROL_LABEL_LISTS = CONTROL_ONLY + """
SELECT record_id, vertex_text, edge_text,
  CASE WHEN vertex_text IS NULL OR vertex_text = 'null' OR regexp_replace(vertex_text, ',+$', '') = ''
       THEN []::VARCHAR[] ELSE string_split(regexp_replace(vertex_text, ',+$', ''), ',') END AS vertex_labels,
  CASE WHEN edge_text IS NULL OR edge_text = 'null' OR regexp_replace(edge_text, ',+$', '') = ''
       THEN []::VARCHAR[] ELSE string_split(regexp_replace(edge_text, ',+$', ''), ',') END AS edge_labels
FROM ctext WHERE is_obj
"""

CONTROL_VERSION = CONTROL_ONLY + "SELECT seq, version FROM settings"

CONTROL_REJECTS = CONTROL_ONLY + """
SELECT record_id, log_time, reason, value FROM creason WHERE reason IS NOT NULL
"""

CONTROL_LATEST = CONTROL_ONLY + """
SELECT seq, size_ms, slide_ms, vertex_label, edge_label_filter, with_grouping, version
FROM settings ORDER BY seq DESC LIMIT 1
"""

CONTROL_CHANGES = CONTROL_ONLY + """
, flagged AS (
  SELECT seq, coalesce(size_ms <> lag(size_ms) OVER w OR slide_ms <> lag(slide_ms) OVER w
                       OR with_grouping <> lag(with_grouping) OVER w, false) AS restarts
  FROM settings WINDOW w AS (ORDER BY seq)
)
SELECT seq, restarts, sum(restarts::BIGINT) OVER (ORDER BY seq)::BIGINT AS run FROM flagged
"""

CONTROL_INGEST = CONTROL_NORMALIZE

# Social edges with the setting in force at their event time.
_STAMPED = """
, stamped AS (
  SELECT e.*, s.seq, s.version, s.size_ms, s.slide_ms, s.vertex_label, s.edge_label_filter,
         s.vertex_labels, s.edge_labels, s.with_grouping,
    (len(s.vertex_labels) = 0 OR list_contains(s.vertex_labels, e.src_label)
       OR list_contains(s.vertex_labels, e.dst_label)) AS v_ok,
    (len(s.edge_labels) = 0 OR list_contains(s.edge_labels, e.edge_label)) AS e_ok
  FROM edges e JOIN settings s
    ON (s.valid_from IS NULL OR s.valid_from <= e.ts) AND (s.valid_to IS NULL OR e.ts < s.valid_to)
), windowed AS (
  SELECT *, make_timestamp(s * 1000) AS window_start, make_timestamp((s + size_ms) * 1000) AS window_end
  FROM (SELECT *, unnest(generate_series(
      (ts_ms - size_ms) - (((ts_ms - size_ms) % slide_ms) + slide_ms) % slide_ms + slide_ms,
      ts_ms - ((ts_ms % slide_ms) + slide_ms) % slide_ms, slide_ms)) AS s
    FROM stamped)
)
"""

CONTROL_ASOF_EDGE = WITH_EDGES + _STAMPED + "SELECT record_id, ts, seq, version FROM stamped"

SUBGRAPH = WITH_EDGES + _STAMPED + """
SELECT record_id, seq, edge_label, src_label, dst_label FROM stamped WHERE coalesce(v_ok, false) AND coalesce(e_ok, false)
"""

SUBGRAPH_SUBSTRING = WITH_EDGES + _STAMPED + """
SELECT record_id, seq, edge_label, src_label, dst_label FROM stamped
WHERE (coalesce(vertex_label, '') = '' OR coalesce(contains(vertex_label, src_label), false)
       OR coalesce(contains(vertex_label, dst_label), false))
  AND (coalesce(edge_label_filter, '') = '' OR coalesce(contains(edge_label_filter, edge_label), false))
"""

EXCLUDED_EDGES = WITH_EDGES + _STAMPED + """
SELECT record_id, seq, NOT coalesce(v_ok, false) AS vertex_fail, NOT coalesce(e_ok, false) AS edge_fail
FROM stamped WHERE NOT (coalesce(v_ok, false) AND coalesce(e_ok, false))
"""

LABEL_PROJECTION = WITH_EDGES + _STAMPED + """
SELECT record_id, seq, with_grouping,
  CASE WHEN with_grouping THEN edge_label ELSE edge_id END AS edge_id, edge_label,
  CASE WHEN with_grouping THEN src_label ELSE src_id END AS src_id, src_label,
  CASE WHEN with_grouping THEN dst_label ELSE dst_id END AS dst_id, dst_label,
  CASE WHEN with_grouping THEN NULL ELSE remark END AS remark, ts, 1::BIGINT AS edge_count
FROM stamped
"""

DYNAMIC_WINDOW_EDGES = WITH_EDGES + _STAMPED + "SELECT record_id, seq, window_start, window_end FROM windowed"

CONTROLLED_WINDOW_SUMMARY = WITH_EDGES + _STAMPED + """
SELECT window_start, window_end, version, src_label, edge_label, dst_label, count(*)::BIGINT AS kept_edges
FROM windowed WHERE coalesce(v_ok, false) AND coalesce(e_ok, false) GROUP BY ALL
"""

CONTROL_ASOF_WINDOW = WITH_EDGES + """
, summary AS (
  SELECT ws, src_label, edge_label, dst_label, count(*)::BIGINT AS edge_count
  FROM (SELECT e.*, (e.ts_ms - ((e.ts_ms % 7200000) + 7200000) % 7200000) - k * 7200000 AS ws
        FROM edges e, range(0, 3) AS r(k))
  WHERE ws + 21600000 > ts_ms GROUP BY ALL
)
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 21600000) * 1000) AS window_end,
       src_label, edge_label, dst_label, edge_count, s.seq, s.version
FROM summary JOIN settings s
  ON (s.valid_from IS NULL OR s.valid_from <= make_timestamp((ws + 21600000 - 1) * 1000))
 AND (s.valid_to IS NULL OR make_timestamp((ws + 21600000 - 1) * 1000) < s.valid_to)
"""
