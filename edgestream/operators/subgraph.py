"""Label filters that select a subgraph of the edge stream.

Exact filters compare labels with list items (case-sensitive, untrimmed) and
keep an edge when *either* endpoint matches -- not an induced subgraph.
Substring filters test whether a label occurs inside the raw filter text.
An empty list or text keeps every edge.  All are narrow row predicates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _in_list(label: Column, labels: Column) -> Column:
    return F.coalesce(F.array_contains(labels, label), F.lit(False))


def vertex_list_ok(labels: Column) -> Column:
    """True when the source or target label is in ``labels`` or the list is empty."""
    return ((F.size(labels) == 0) | _in_list(F.col("src_label"), labels)
            | _in_list(F.col("dst_label"), labels))


def edge_list_ok(labels: Column) -> Column:
    return (F.size(labels) == 0) | _in_list(F.col("edge_label"), labels)


def filter_vertex_labels(edges: DataFrame, labels: list[str]) -> DataFrame:
    """Keep edges with at least one endpoint label in ``labels``."""
    if not labels:
        return edges
    return edges.where(F.col("src_label").isin(labels) | F.col("dst_label").isin(labels))


def filter_edge_labels(edges: DataFrame, labels: list[str]) -> DataFrame:
    """Keep edges whose relation is in ``labels``."""
    if not labels:
        return edges
    return edges.where(F.col("edge_label").isin(labels))


def exact_checks(vertex_labels: str = "vertex_labels", edge_labels: str = "edge_labels"
                 ) -> tuple[Column, Column]:
    """(vertex filter passes, relation filter passes) for stamped rows."""
    return vertex_list_ok(F.col(vertex_labels)), edge_list_ok(F.col(edge_labels))


def _occurs_in(label: Column, text: Column) -> Column:
    return F.coalesce(F.contains(text, label), F.lit(False))


def _raw_checks(row, vertex_text: Column, edge_text: Column) -> tuple[Column, Column]:
    v_ok = ((F.coalesce(vertex_text, F.lit("")) == "") | _occurs_in(row("src_label"), vertex_text)
            | _occurs_in(row("dst_label"), vertex_text))
    return v_ok, (F.coalesce(edge_text, F.lit("")) == "") | _occurs_in(row("edge_label"), edge_text)


def substring_checks(vertex_text: str = "vertex_label", edge_text: str = "edge_label_filter"
                     ) -> tuple[Column, Column]:
    """(vertex filter passes, relation filter passes) matching labels inside raw texts."""
    return _raw_checks(F.col, F.col(vertex_text), F.col(edge_text))


def passes_raw_filters(row: Column, vertex_text: Column, edge_text: Column) -> Column:
    """Whether the labels in the struct ``row`` pass both filters, matching labels inside raw texts."""
    v_ok, e_ok = _raw_checks(lambda name: row[name], vertex_text, edge_text)
    return v_ok & e_ok
