"""Control messages: decode, validate and normalise them into a settings timeline.

A control message replaces the whole query setting: window size and slide
(``<integer>.<unit>`` texts), vertex and relation label filters (comma
lists) and summary mode.  It applies from its ``timestamp`` (epoch ms),
else from its arrival time.  The timeline holds one row per valid message
plus ``seq`` 0 for the defaults, each with its half-open validity range.

The control log is a human-scale configuration stream (tens to thousands of
rows), so the ordering steps here run over the whole table in one window;
edge-sized data never passes through them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edgestream.functions.text import INTEGER_TEXT, epoch_ms_or_null, json_object

# Default setting before any message: 30-second windows sliding by 10 seconds,
# no filters, no summary mode.
DEFAULT_WINDOW_TEXT = "30.seconds"
DEFAULT_SLIDE_TEXT = "10.seconds"
DEFAULT_SIZE_MS = 30_000
DEFAULT_SLIDE_MS = 10_000

# Duration units and their length in milliseconds (sub-millisecond units are
# divided, truncating toward zero).
UNIT_MS = {"DAYS": 86_400_000, "HOURS": 3_600_000, "MINUTES": 60_000, "SECONDS": 1_000,
           "MILLISECONDS": 1}
UNIT_DIVISOR = {"MICROSECONDS": 1_000, "NANOSECONDS": 1_000_000}
DURATION_TEXT = r"^([0-9]+)\.([A-Za-z]+)\z"

CONTROL_FIELDS = ("windowSize STRING, slideSize STRING, vertexLabel STRING, edgeLabel STRING, "
                  "withGrouping STRING, timestamp STRING")

SETTINGS_COLUMNS = ["seq", "valid_from", "valid_to", "size_ms", "slide_ms", "vertex_label",
                    "edge_label_filter", "vertex_labels", "edge_labels", "with_grouping", "version"]

REJECT_REASONS = ["bad_json", "bad_duration", "bad_grouping", "bad_timestamp"]


def duration_ms(text: Column) -> Column:
    """Milliseconds of a ``<integer>.<unit>`` text, or null when not well formed."""
    n = F.regexp_extract(text, DURATION_TEXT, 1).try_cast("bigint")
    unit = F.upper(F.regexp_extract(text, DURATION_TEXT, 2))
    expr = F.lit(None).cast("bigint")
    for name, ms in UNIT_MS.items():
        expr = F.when(unit == name, F.try_multiply(n, F.lit(ms))).otherwise(expr)
    for name, div in UNIT_DIVISOR.items():
        expr = F.when(unit == name, F.call_function("div", n, F.lit(div))).otherwise(expr)
    return F.when(F.coalesce(text.rlike(DURATION_TEXT), F.lit(False)), expr)


def label_list(text: Column) -> Column:
    """Split a filter text at commas: untrimmed, trailing empty items dropped.

    Null, '' and the text 'null' mean no filter (an empty list).
    """
    stripped = F.regexp_replace(text, r",+\z", "")
    empty = F.array().cast("array<string>")
    return (F.when(text.isNull() | (text == "null") | (stripped == ""), empty)
            .otherwise(F.split(stripped, ",", -1)))


def _kind(v: Column, field: str) -> Column:
    """Variant type name of a JSON field: null when absent, 'VOID' when JSON null."""
    return F.expr(f"schema_of_variant(variant_get({v}, '$.{field}'))") if isinstance(v, str) else None


def parse_control(control_log: DataFrame) -> DataFrame:
    """One row per distinct record with its decoded fields and first failing check.

    Field types are taken from a variant parse, so a bare number is never
    mistaken for a text and a quoted boolean is told from a bare one.
    """
    base = control_log.select(
        "record_id", "log_time", "value",
        json_object(F.col("value"), CONTROL_FIELDS).alias("r"),
        F.expr("try_parse_json(value)").alias("v")).dropDuplicates(["record_id"])
    kinds = {f: _kind("v", f) for f in ["windowSize", "slideSize", "vertexLabel", "edgeLabel",
                                         "withGrouping", "timestamp"]}

    def text_of(field: str) -> Column:
        return F.when(kinds[field] == "STRING", F.col(f"r.{field}"))

    def present(field: str) -> Column:
        return F.coalesce(kinds[field] != "VOID", F.lit(False))

    g = F.lower(F.col("r.withGrouping"))
    grouping_ok = (~present("withGrouping")
                   | ((kinds["withGrouping"] == "BOOLEAN")
                      | ((kinds["withGrouping"] == "STRING") & g.isin("true", "false"))))
    ts_ok = (~present("timestamp")
             | (kinds["timestamp"].isin("TINYINT", "SMALLINT", "INT", "BIGINT")
                | ((kinds["timestamp"] == "STRING")
                   & F.coalesce(F.col("r.timestamp").rlike(INTEGER_TEXT), F.lit(False)))))
    staged = base.select(
        "record_id", "log_time", "value", "r",
        text_of("windowSize").alias("window_text"), text_of("slideSize").alias("slide_text"),
        present("windowSize").alias("has_window"), present("slideSize").alias("has_slide"),
        text_of("vertexLabel").alias("vertex_text"), text_of("edgeLabel").alias("edge_text"),
        F.coalesce(grouping_ok, F.lit(False)).alias("grouping_ok"),
        F.coalesce(present("withGrouping") & (g == "true"), F.lit(False)).alias("with_grouping"),
        present("timestamp").alias("has_timestamp"),
        F.coalesce(ts_ok, F.lit(False)).alias("timestamp_ok"),
        epoch_ms_or_null(F.col("r.timestamp")).alias("ts_ms"))
    staged = staged.select("*", duration_ms(F.col("window_text")).alias("size_ms"),
                           duration_ms(F.col("slide_text")).alias("slide_ms"))
    bad_size = F.col("has_window") & ~F.coalesce(F.col("size_ms") > 0, F.lit(False))
    bad_slide = F.col("has_slide") & ~F.coalesce(F.col("slide_ms") > 0, F.lit(False))
    reason = (F.when(F.col("r").isNull(), "bad_json")
              .when(bad_size | bad_slide, "bad_duration")
              .when(~F.col("grouping_ok"), "bad_grouping")
              .when(~F.col("timestamp_ok") | (F.col("has_timestamp") & F.col("ts_ms").isNull()),
                    "bad_timestamp"))
    return staged.withColumn("reason", reason)


def control_durations(control_log: DataFrame) -> DataFrame:
    return (parse_control(control_log).where(F.col("r").isNotNull())
            .select("record_id", "window_text", "slide_text", "size_ms", "slide_ms"))


def control_label_lists(control_log: DataFrame) -> DataFrame:
    return (parse_control(control_log).where(F.col("r").isNotNull())
            .select("record_id", "vertex_text", "edge_text",
                    label_list(F.col("vertex_text")).alias("vertex_labels"),
                    label_list(F.col("edge_text")).alias("edge_labels")))


def control_rejects(control_log: DataFrame) -> DataFrame:
    return (parse_control(control_log).where(F.col("reason").isNotNull())
            .select("record_id", "log_time", "reason", "value"))


def version_text(slide_text: Column, window_text: Column, vertex_label: Column,
                 edge_label: Column, with_grouping: Column) -> Column:
    """``slide-window-vertexFilter-edgeFilter-(No)Grouping``; a null filter prints 'null'."""
    return F.concat_ws("-", slide_text, window_text,
                       F.coalesce(vertex_label, F.lit("null")), F.coalesce(edge_label, F.lit("null")),
                       F.when(with_grouping, F.lit("Grouping")).otherwise(F.lit("NoGrouping")))


def _null_filter(text: Column) -> Column:
    return F.when(text != "null", text)


def settings_timeline(control_log: DataFrame, by: str | None = None) -> DataFrame:
    """The validated settings table: defaults (seq 0) plus one row per valid message.

    With ``by``, the log holds several message sets told apart by column
    ``by`` (say, the messages known at successive times) and one timeline
    is built per value, in one plan.
    """
    spark = control_log.sparkSession
    keys = [by] if by else []
    parsed = parse_control(control_log)
    if by:
        parsed = parse_control(control_log.select("record_id", "log_time", "value").distinct()).join(
            control_log.select("record_id", by), "record_id")
    valid = parsed.where(F.col("reason").isNull())
    rows = valid.select(
        *keys,
        F.col("record_id").alias("seq"),
        F.coalesce(F.timestamp_millis(F.col("ts_ms")), F.col("log_time")).alias("valid_from"),
        F.coalesce(F.col("size_ms"), F.lit(DEFAULT_SIZE_MS)).cast("bigint").alias("size_ms"),
        F.coalesce(F.col("slide_ms"), F.lit(DEFAULT_SLIDE_MS)).cast("bigint").alias("slide_ms"),
        _null_filter(F.col("vertex_text")).alias("vertex_label"),
        _null_filter(F.col("edge_text")).alias("edge_label_filter"),
        F.col("with_grouping"),
        F.coalesce(F.col("window_text"), F.lit(DEFAULT_WINDOW_TEXT)).alias("window_text"),
        F.coalesce(F.col("slide_text"), F.lit(DEFAULT_SLIDE_TEXT)).alias("slide_text"))
    default_cols = [F.lit(0).cast("bigint").alias("seq"), F.lit(None).cast("timestamp").alias("valid_from"),
                    F.lit(DEFAULT_SIZE_MS).cast("bigint").alias("size_ms"),
                    F.lit(DEFAULT_SLIDE_MS).cast("bigint").alias("slide_ms"),
                    F.lit(None).cast("string").alias("vertex_label"),
                    F.lit(None).cast("string").alias("edge_label_filter"),
                    F.lit(False).alias("with_grouping"), F.lit(DEFAULT_WINDOW_TEXT).alias("window_text"),
                    F.lit(DEFAULT_SLIDE_TEXT).alias("slide_text")]
    if by:
        defaults = control_log.select(by).distinct().select(by, *default_cols)
    else:
        defaults = spark.range(1).select(*default_cols)
    timeline = defaults.unionByName(rows)
    order = Window.partitionBy(*keys).orderBy(F.col("valid_from").asc_nulls_first(), F.col("seq"))
    return timeline.select(
        *keys,
        "seq", "valid_from", F.lead("valid_from").over(order).alias("valid_to"),
        "size_ms", "slide_ms", "vertex_label", "edge_label_filter",
        label_list(F.col("vertex_label")).alias("vertex_labels"),
        label_list(F.col("edge_label_filter")).alias("edge_labels"),
        "with_grouping",
        version_text(F.col("slide_text"), F.col("window_text"), F.col("vertex_label"),
                     F.col("edge_label_filter"), F.col("with_grouping")).alias("version"),
        "window_text", "slide_text")


def control_normalize(control_log: DataFrame) -> DataFrame:
    return settings_timeline(control_log).select(*SETTINGS_COLUMNS)


def control_json(settings: DataFrame) -> DataFrame:
    """Each setting written back as a control message that decodes to the same setting."""
    msg = F.struct(
        F.lit("Control").alias("label"),
        F.col("window_text").alias("windowSize"),
        F.col("slide_text").alias("slideSize"),
        F.col("vertex_label").alias("vertexLabel"),
        F.col("edge_label_filter").alias("edgeLabel"),
        F.when(F.col("with_grouping"), F.lit("true")).otherwise(F.lit("false")).alias("withGrouping"),
        F.unix_millis(F.col("valid_from")).cast("string").alias("timestamp"))
    return settings.select("seq", F.to_json(msg, {"ignoreNullFields": "false"}).alias("message"))


def control_latest(settings: DataFrame) -> DataFrame:
    """The setting now in force: the last valid message to arrive (largest seq)."""
    latest = settings.agg(F.max_by(F.struct(*settings.columns), F.col("seq")).alias("s"))
    return latest.select("s.*").select("seq", "size_ms", "slide_ms", "vertex_label",
                                       "edge_label_filter", "with_grouping", "version")


def control_changes(settings: DataFrame) -> DataFrame:
    """Flag settings that restart windowing (size, slide or mode change) and number the runs."""
    order = Window.orderBy("seq")
    changed = ((F.col("size_ms") != F.lag("size_ms").over(order))
               | (F.col("slide_ms") != F.lag("slide_ms").over(order))
               | (F.col("with_grouping") != F.lag("with_grouping").over(order)))
    flagged = settings.select("seq", F.coalesce(changed, F.lit(False)).alias("restarts"))
    run = F.sum(F.col("restarts").cast("bigint")).over(order.rowsBetween(Window.unboundedPreceding, 0))
    return flagged.select("seq", "restarts", run.alias("run"))
