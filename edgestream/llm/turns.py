"""The order of a conversation's turns, from columns that stay small however long the texts are."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HEAD = 64
#: Turns stand by number, those without one first; equal numbers stand by role, then by text.
ORDER = ["turn", "role", "head", "digest"]


def narrow(turns: DataFrame) -> DataFrame:
    """``turns`` with null roles and texts emptied, and with ``head`` and ``digest`` of each row.

    ``digest`` is the SHA-256 of role and text.  It also settles the order of two
    texts of one turn and role that agree in their first 64 characters.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    named = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    whole = F.concat(F.length("role"), F.lit(":"), "role", "text")
    return named.withColumns({"head": F.substring("text", 1, HEAD), "digest": F.unhex(F.sha2(whole, 256))})
