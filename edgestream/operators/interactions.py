"""Who interacts with whom, and how much influence that gives each user.

Posts and comments are resolved to their authors by two plain equi-joins.  The
author table is written first, so both joins read ordinary shuffles and adaptive
execution can split the rows of a popular post over several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Relations whose source, or target, is a post or comment that stands for its author.
BY_AUTHOR = ["At", "ReplyOf", "Mentioned"]
TO_AUTHOR = ["ReplyOf", "Mentioned"]
INPUT = ["edge_id", "edge_label", "ts", "src_id", "src_label", "dst_id", "dst_label"]

DAMPING = 0.85
#: Greatest relative error of a score before all are scaled to sum to 1; the scaling can double it.
TOLERANCE = 0.002
STEPS = 6
LINKS_PER_PART = 100_000


def authors(edges: DataFrame) -> DataFrame:
    """``label, id, author`` of each post and comment: the source of its latest 'Author' edge."""
    made = edges.where(F.col("edge_label") == "Author")
    latest = F.max_by("src_id", F.struct("ts", "record_id"))
    return made.groupBy(F.col("dst_label").alias("label"), F.col("dst_id").alias("id")).agg(latest.alias("author"))


def user_interactions(edges: DataFrame) -> DataFrame:
    """One row per pair of users and relation, from edges with ``record_id`` and ``INPUT``.

    Follows go from user to user; mentions, replies and shares go from the
    author of their source.  An edge whose author is unknown gives none.
    """
    known = authors(edges).checkpoint()
    rows = edges.where(F.col("edge_label").isin("Fans", *BY_AUTHOR)).select(*INPUT)

    def resolved(rows: DataFrame, side: str, labels: list[str], name: str) -> DataFrame:
        own = F.when(F.col("edge_label").isin(labels), F.col(f"{side}_id"))
        found = known.select(F.col("label").alias("_label"), F.col("id").alias("_id"), F.col("author").alias("_author"))
        joined = rows.withColumn("_own", own).join(
            found, (F.col(f"{side}_label") == F.col("_label")) & (F.col("_own") == F.col("_id")), "left")
        user = F.when(F.col("edge_label").isin(labels), F.col("_author")).otherwise(F.col(f"{side}_id"))
        return joined.withColumn(name, user).where(F.col(name).isNotNull()).drop("_own", "_label", "_id", "_author")

    both = resolved(resolved(rows, "src", BY_AUTHOR, "from_user"), "dst", TO_AUTHOR, "to_user")
    # First by edge id, which lets busy pairs of users be counted in parts.
    once = both.groupBy("from_user", "to_user", "edge_label", "edge_id").agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    return once.groupBy("from_user", "to_user", "edge_label").agg(
        F.count(F.lit(1)).alias("interactions"), F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"))


def influence(links: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """``user_id`` and ``score`` of everyone in ``links`` (``from_user, to_user, weight``, one row per pair).

    A score is a small share that all users get, plus what users pass on in
    proportion to their links' weights; who links to nobody passes on to all.
    Since those shares and the first go to everyone alike, the scores are the
    summed weights of all walks through the links, scaled to sum to 1.

    Walks are summed by length, ``STEPS`` lengths a block.  If each user's sum of
    one block is between ``low`` and ``high`` times that of the block before, the
    same holds for all later blocks, which bounds what is missing.  The middle of
    the bounds is added, and the work ends once half their distance is within
    ``tolerance`` of every score.
    """
    out = links.groupBy("from_user").agg(F.sum("weight").alias("total"), F.ceil(F.count(F.lit(1)) / LINKS_PER_PART).alias("parts"))
    # A user with very many links has them in several parts.  ``share`` is null in
    # the row that keeps a user's own sums.
    part = F.pmod(F.xxhash64("to_user"), F.col("parts")).cast("int")
    moves = links.join(out, "from_user").select("from_user", part.alias("part"), "to_user", (F.col("weight") / F.col("total") * DAMPING).alias("share"))
    users = links.select(F.explode(F.array("from_user", "to_user")).alias("from_user")).distinct()
    own = users.select("from_user", F.lit(0).alias("part"), F.col("from_user").alias("to_user"), F.lit(None).cast("double").alias("share"))
    moves = moves.unionByName(own).repartition("from_user", "part").checkpoint()
    state = users.join(out.select("from_user", "parts"), "from_user", "left").select(
        F.col("from_user").alias("user"), F.coalesce("parts", F.lit(1)).alias("parts"), F.lit(1.0).alias("last"),
        F.lit(0.0).alias("block"), F.lit(0.0).alias("before"), F.lit(1.0).alias("score"))
    kept = F.col("share").isNull()
    shrinks = DAMPING ** STEPS
    first = True
    while True:
        for _ in range(STEPS):
            sent = state.withColumn("at", F.explode(F.sequence(F.lit(0), F.col("parts").cast("int") - 1)))
            sent = sent.join(moves, (F.col("user") == F.col("from_user")) & (F.col("at") == F.col("part")))
            state = sent.groupBy(F.col("to_user").alias("user")).agg(
                F.max(F.when(kept, F.col("parts"))).alias("parts"),
                F.sum(F.when(kept, 0.0).otherwise(F.col("last") * F.col("share"))).alias("last"),
                *[F.sum(F.when(kept, F.col(c))).alias(c) for c in ("block", "before", "score")])
            state = state.withColumn("block", F.col("block") + F.col("last"))
        state = state.checkpoint()
        ratio = F.when(F.col("before") > 0, F.col("block") / F.col("before"))
        low, high, rest = state.agg(F.min(ratio), F.max(ratio), F.sum("block")).first()
        if rest is None:  # there are no links
            return state.select(F.col("user").alias("user_id"), "score")
        # All later blocks together weigh so much, whoever they fall to.
        missing = rest * shrinks / (1 - shrinks)
        spread = lambda r: F.col("block") * F.lit(r / (1 - r))
        score = F.col("score") + F.col("block")
        if missing <= tolerance:
            break
        if not first and high is not None and high < 1:
            middle = (spread(low) + spread(high)) / 2
            error = state.agg(F.max((spread(high) - spread(low)) / 2 / (score + middle))).first()[0]
            if error <= tolerance:
                score = score + middle
                break
        state = state.select("user", "parts", "last", F.lit(0.0).alias("block"), F.col("block").alias("before"), score.alias("score"))
        first = False
    found = state.select(F.col("user").alias("user_id"), score.alias("score"))
    total = found.agg(F.sum("score")).first()[0]
    return found.withColumn("score", F.col("score") / F.lit(total))
