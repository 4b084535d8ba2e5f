"""As-of stamping: attach to each row the control setting in force at a time.

Settings form a timeline of half-open ranges ``[valid_from, valid_to)``
(null bounds open) that partition time, so every row matches exactly one.

Both sides meet by time bucket.  The buckets span the settings' own start times,
as many as there are settings, and rows before or after them fall into the first
or last one.  So each bucket holds few settings however long the timeline is, the
stamped rows are read once, and they may come from a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _in_range(t: Column) -> Column:
    return ((F.col("valid_from").isNull() | (F.col("valid_from") <= t))
            & (F.col("valid_to").isNull() | (t < F.col("valid_to"))))


def stamp(rows: DataFrame, settings: DataFrame, at: Column, columns: list[str] | None = None) -> DataFrame:
    """Join each row with the setting whose range contains ``at``.

    ``columns`` selects the setting columns to attach (``seq`` always comes).
    """
    cols = ["seq"] + [c for c in (columns or []) if c != "seq"]
    side = settings.select(*cols, "valid_from", "valid_to")
    first, last, n = side.agg(F.min(F.unix_millis("valid_from")), F.max(F.unix_millis("valid_from")), F.count("*")).first()
    width = max(1, -(-((last or 0) - (first or 0) + 1) // max(1, n)))

    def bucket(t: Column, otherwise: int) -> Column:
        place = F.floor((F.unix_millis(t) - F.lit(first or 0)) / width).cast("bigint")
        return F.least(F.greatest(F.coalesce(place, F.lit(otherwise)), F.lit(0)), F.lit(n)).cast("bigint")

    reach = F.sequence(bucket(F.col("valid_from"), 0), bucket(F.col("valid_to"), n))
    keyed = side.select("*", F.explode(reach).alias("_of"))
    staged = rows.withColumn("_at", at)
    staged = staged.withColumn("_bucket", bucket(F.col("_at"), 0))
    joined = staged.join(keyed, (F.col("_bucket") == F.col("_of")) & _in_range(F.col("_at")), "left")
    return joined.drop("_at", "_bucket", "_of", "valid_from", "valid_to")
