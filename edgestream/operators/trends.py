"""The most used tags of each window and their place in the window before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edgestream.operators.windows import with_fixed_windows

WINDOW = ["window_start", "window_end"]


def trending_tags(uses: DataFrame, size_ms: int, slide_ms: int, places: int = 10) -> DataFrame:
    """The first ``places`` tags of each window by the number of different posts that use them.

    ``uses`` has ``record_id, ts, post, tag_id, name``.  Equal numbers stand by
    ``tag_id``.  ``previous_position`` counts all tags of the window one slide
    earlier.  No task orders a window's tags: only the best few of each task
    are compared, and a place in the window before is the number of tags ahead.
    """
    rows = with_fixed_windows(uses, size_ms, slide_ms)
    latest = F.max(F.struct("ts", "record_id", "name")).alias("latest")
    posts = rows.groupBy(*WINDOW, "tag_id", "post").agg(latest)
    tags = posts.groupBy(*WINDOW, "tag_id").agg(F.count(F.lit(1)).alias("posts"), F.max("latest").alias("latest")).checkpoint()
    order = Window.partitionBy("window_start").orderBy(F.desc("posts"), "tag_id")
    top = tags.withColumn("position", F.row_number().over(order)).where(F.col("position") <= places)

    slide = F.make_dt_interval(secs=F.lit(slide_ms / 1000))
    wanted = top.select((F.col("window_start") - slide).alias("earlier"), F.col("tag_id").alias("tag"))
    before = tags.select(F.col("window_start").alias("earlier"), F.col("tag_id").alias("tag"), F.col("posts").alias("had"))
    found = wanted.join(before, ["earlier", "tag"])
    ahead = (F.col("posts") > F.col("had")) | ((F.col("posts") == F.col("had")) & (F.col("tag_id") < F.col("tag")))
    places_before = (found.join(tags, found["earlier"] == tags["window_start"]).groupBy("earlier", "tag")
                     .agg((F.count_if(ahead) + 1).cast("int").alias("previous_position")))
    return top.withColumns({"earlier": F.col("window_start") - slide, "tag": F.col("tag_id")}).join(
        places_before, ["earlier", "tag"], "left").select(
        *WINDOW, "position", "tag_id", F.col("latest.name").alias("name"), "posts", "previous_position")
