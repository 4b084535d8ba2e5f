"""Small validation and parsing expressions shared by the decoders."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TEXT = r"^-?[0-9]+\z"
SIGNED_INTEGER_TEXT = r"^[+-]?[0-9]+\z"

# What the microsecond timestamp type can hold, in epoch milliseconds.
MIN_EPOCH_MS = -9223372036854775
MAX_EPOCH_MS = 9223372036854775

END_MARK = "end of text"
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parsed_object(text: Column, ddl_fields: str) -> Column:
    """Parse ``text`` between marks, as ``whole`` of type array of objects, for ``single_object``.

    The mark behind the text only comes back when the parser read all of the text
    as one value, so trailing content, a cut record and a second value show.
    Fields declared STRING take quoted and bare values alike; one declared
    VARIANT keeps its type (see ``string_value``).
    """
    marked = F.concat(F.lit('{"whole":['), text, F.lit(f'],"mark":"{END_MARK}"}}'))
    return F.from_json(marked, f"whole array<struct<{ddl_fields}>>, mark string", STRICT_JSON)


def single_object(parsed: Column) -> Column:
    """The object that a text holds, or null unless the text is exactly one JSON object."""
    return F.when((parsed["mark"] == END_MARK) & (F.size(parsed["whole"]) == 1), parsed["whole"][0])


def json_object(text: Column, ddl_fields: str) -> Column:
    """``text`` as exactly one JSON object, else null."""
    return single_object(parsed_object(text, ddl_fields))


def string_value(value: Column) -> Column:
    """A VARIANT field's text where it is a JSON string, else null."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def materialize(df, *cols: Column):
    """Append computed columns behind a generator so they are evaluated once.

    Filters are never pushed below a ``Generate``, so an expensive expression
    computed here (a JSON parse, say) is not duplicated into later predicates.
    """
    return df.select(F.inline(F.array(F.struct("*", *cols))))


def integer_text(text: Column, signed: bool = False) -> Column:
    """True when ``text`` is an integer written with digits only."""
    return F.coalesce(text.rlike(SIGNED_INTEGER_TEXT if signed else INTEGER_TEXT), F.lit(False))


def epoch_ms_or_null(text: Column) -> Column:
    """Integer text as epoch milliseconds, or null when unreadable or out of range."""
    ms = F.when(integer_text(text), text.try_cast("bigint"))
    return F.when(ms.between(MIN_EPOCH_MS, MAX_EPOCH_MS), ms)
