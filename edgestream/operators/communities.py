"""Communities of users who interact mostly with each other.

Communities are found by raising modularity: the share of link weight inside
communities, less what users of the same weights would have there by chance.
Users move to the community next to them that gains most.  When moves become few,
each community becomes one node, and the same is done with these.

All nodes look at the same state, so two neighbours could swap places for ever.
Only half of them, another half each time, may therefore move at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgestream.session import new_run_dir

#: Times that nodes may move before communities become nodes, unless fewer than the share ``FEW`` move.
MOVES = 8
FEW = 0.01
#: The work ends once a step leaves more than this share of its nodes.
SETTLED = 0.95


def written(rows: DataFrame) -> DataFrame:
    """``rows`` as a table in the work folder.

    A checkpoint would also keep how its rows are ordered and partitioned; over many
    turns these descriptions grow until planning takes minutes.
    """
    path = new_run_dir(rows.sparkSession, "communities")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _with_totals(nodes: DataFrame) -> DataFrame:
    """``nodes`` (``id, degree, home, moved``) with ``total``, the summed degrees of each node's home.

    Both sides of the join are written first, so that a giant community can be split over tasks.
    """
    nodes = nodes.transform(written)
    totals = nodes.groupBy("home").agg(F.sum("degree").alias("total")).transform(written)
    return nodes.join(totals, "home")


def _moved(nodes: DataFrame, links: DataFrame, weight: int, turn: int) -> DataFrame:
    """``nodes`` after one turn, in which half of them move to the best community next to them."""
    near = links.join(nodes.select(F.col("id").alias("to"), "home", "total"), "to").select(
        F.col("from").alias("id"), "degree", "home", "total", "weight", F.lit(0).alias("own"))
    here = nodes.select("id", "degree", "home", "total", F.lit(0).cast("long").alias("weight"), F.lit(1).alias("own"))
    choices = near.unionByName(here).groupBy("id", "home").agg(
        F.max("degree").alias("degree"), F.max("total").alias("total"), F.sum("weight").alias("weight"), F.max("own").alias("own"))
    others = F.col("total") - F.col("own") * F.col("degree")
    gain = F.col("weight") - F.col("degree").cast("double") * others / F.lit(float(weight))
    best = choices.groupBy("id").agg(
        F.max("degree").alias("degree"), F.max(F.when(F.col("own") == 1, F.col("home"))).alias("old"),
        F.max(F.struct(gain.alias("gain"), "own", "home")).alias("best"))
    may_move = F.pmod(F.xxhash64("id", F.lit(turn)), F.lit(2)) == 0
    return _with_totals(best.select("id", "degree", F.when(may_move, F.col("best.home")).otherwise(F.col("old")).alias("home"),
                                    (may_move & (F.col("best.own") == 0)).alias("moved")))


def connected_parts(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``id, part`` of all ``nodes`` (``id``): the smallest id reachable through ``links`` (``from, to``, both directions)."""
    state = nodes.select("id", F.col("id").alias("part")).transform(written)
    while True:
        near = links.join(state.select(F.col("id").alias("to"), "part"), "to").select(F.col("from").alias("id"), "part", F.lit(0).alias("own"))
        least = near.unionByName(state.withColumn("own", F.lit(1))).groupBy("id").agg(
            F.min("part").alias("part"), F.max(F.when(F.col("own") == 1, F.col("part"))).alias("old")).transform(written)
        if least.where("part <> old").isEmpty():
            return least.select("id", "part")
        # The part that one's part has found is at least as small, which halves long ways.
        ahead = least.select(F.col("id").alias("part"), F.col("part").alias("next"))
        state = least.join(ahead, "part").select("id", F.col("next").alias("part")).transform(written)


def communities(pairs: DataFrame) -> DataFrame:
    """``user_id, community_id, members`` of everyone linked by ``pairs`` (``from_user, to_user, weight``).

    Direction does not matter, and links of users to themselves are left out.  A
    community is named after its smallest ``user_id`` and is connected by links
    among its members.
    """
    ends = [F.struct(F.col(a).alias("from"), F.col(b).alias("to"), "weight") for a, b in (("from_user", "to_user"), ("to_user", "from_user"))]
    original = (pairs.where("from_user <> to_user").select(F.inline(F.array(*ends)))
                .groupBy("from", "to").agg(F.sum("weight").alias("weight")).transform(written))
    weight = original.agg(F.sum("weight")).first()[0]
    nodes = original.groupBy(F.col("from").alias("id")).agg(F.sum("weight").alias("degree"))
    found, links, turn = None, original, 0
    while weight:
        nodes = _with_totals(nodes.select("id", "degree", F.col("id").alias("home"), F.lit(False).alias("moved")))
        size = nodes.count()
        # A node's degree is needed beside each of its links.
        links = links.join(nodes.select(F.col("id").alias("from"), "degree"), "from").transform(written)
        for _ in range(MOVES):
            turn += 1
            nodes = _moved(nodes, links, weight, turn)
            if nodes.where("moved").count() <= FEW * size:
                break
        homes = nodes.select("id", "home")
        found = (homes if found is None else found.withColumnRenamed("home", "at").join(
            homes.withColumnRenamed("id", "at"), "at").select("id", "home")).transform(written)
        for side in ("from", "to"):
            links = links.join(homes.select(F.col("id").alias(side), F.col("home").alias(f"{side}_home")), side)
        links = (links.where("from_home <> to_home").groupBy(F.col("from_home").alias("from"), F.col("to_home").alias("to"))
                 .agg(F.sum("weight").alias("weight")).transform(written))
        nodes = nodes.groupBy(F.col("home").alias("id")).agg(F.sum("degree").alias("degree")).transform(written)
        if nodes.count() > SETTLED * size:
            break
    if found is None:
        found = nodes.select("id", F.col("id").alias("home"))
    # Who left a community may have held it together.
    inside = original
    for side in ("from", "to"):
        inside = inside.join(found.select(F.col("id").alias(side), F.col("home").alias(f"{side}_home")), side)
    parts = connected_parts(found, inside.where("from_home = to_home").select("from", "to").transform(written))
    members = parts.groupBy("part").agg(F.count(F.lit(1)).alias("members")).transform(written)
    return parts.join(members, "part").select(F.col("id").alias("user_id"), F.col("part").alias("community_id"), "members")
