"""Extension points: user record mappers and chained graph transforms.

A *mapper* turns one raw record into any number of edges of the canonical
flat form.  Column-level mappers are plain ``DataFrame -> DataFrame``
functions; a per-record Python function is run with ``mapInPandas``, one
Arrow batch at a time inside the executors.  A *transform* is any
``DataFrame -> DataFrame`` function; ``apply_transforms`` chains them with
``DataFrame.transform``.  A *predicate* decides over each result row and the
setting in force; a *sink* receives the rows that are kept.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgestream.operators.asof import stamp
from edgestream.operators.control import SETTINGS_COLUMNS

CANONICAL_SCHEMA = ("edge_id STRING, edge_label STRING, ts TIMESTAMP, edge_count BIGINT, src_id STRING, "
                    "src_label STRING, dst_id STRING, dst_label STRING")
CANONICAL_COLUMNS = [f.split()[0] for f in CANONICAL_SCHEMA.split(", ")]

RecordMapper = Callable[[str], Iterable[dict]]
Predicate = Callable[[Column, Column], Column]
Sink = Callable[[DataFrame], None]


def map_records(records: DataFrame, mapper: RecordMapper, column: str = "value",
                schema: str = CANONICAL_SCHEMA) -> DataFrame:
    """Apply a per-record Python ``mapper`` (text -> edge dicts) to a column of records."""
    names = [f.split()[0] for f in schema.split(", ")]
    _ship_by_value(mapper)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [edge for text in batch[column] for edge in (mapper(text) if text is not None else ())]
            out = pd.DataFrame(rows, columns=names, dtype=object)
            if "ts" in out:
                out["ts"] = [None if pd.isna(t) else int(t) for t in out["ts"]]
                out["ts"] = out["ts"].astype("Int64")
            yield out

    # Times travel as milliseconds: pandas has no timestamps after the year 2262.
    plain = ", ".join(f"{n} BIGINT" if n == "ts" else f for n, f in zip(names, schema.split(", ")))
    edges = records.select(column).mapInPandas(run, plain)
    return edges.withColumn("ts", F.timestamp_millis("ts")) if "ts" in names else edges


def _ship_by_value(fn) -> None:
    """Send ``fn``'s module and this one to the executors inside the task closure.

    Executors then need no installed copy of the package.
    """
    from pyspark import cloudpickle
    for name in {fn.__module__, __name__}:
        module = sys.modules.get(name)
        if module is not None and name != "__main__":
            cloudpickle.register_pickle_by_value(module)


def apply_transforms(edges: DataFrame, *transforms: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Chain user graph operators, each an edge-table-to-edge-table function."""
    return reduce(lambda df, t: df.transform(t), transforms, edges)


def filter_results(results: DataFrame, settings: DataFrame, at: Column, keep: Predicate, sink: Sink) -> None:
    """Hand the rows of ``results`` that ``keep`` accepts to ``sink``, each with the ``setting`` in force at ``at``.

    ``keep`` gets the row and the setting as structs and returns a boolean
    column, made of Spark functions or of a user-defined function; null drops
    the row.  ``sink`` gets a table and may do anything with it.  It is called once per
    run, so one that replaces its output, as a published table does, holds each
    row once after a rerun.
    """
    stamped = stamp(results, settings.select(F.struct(*SETTINGS_COLUMNS).alias("setting"), "seq", "valid_from", "valid_to"),
                    at, ["setting"]).select(*results.columns, "setting")
    row = F.struct(*results.columns)
    sink(stamped.where(F.coalesce(keep(row, F.col("setting")), F.lit(False))))
