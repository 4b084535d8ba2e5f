"""Personal data in texts: patterns propose spans, checksums confirm them, context words weigh them.

Everything is built from Spark's own column functions.  Four kinds are always
reported where their pattern and check hold: ``email``, ``ip``, ``card`` (Luhn)
and ``phone``.  Further kinds need a score: ``iban`` is confirmed by its mod-97
check, while ``secret`` and ``id_number`` have no checksum and need a fitting word
shortly before them.

Patterns never give back what they matched and start only where a run of their
characters starts, so the time for a text grows with its length.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTEXT_CHARACTERS = 40
THRESHOLD = 0.5
#: Matches are placed in blocks, as adding to an array copies it.
BLOCK = 128


def digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def luhn(text: Column) -> Column:
    """Whether the digits of ``text`` pass the Luhn check."""
    places = F.split(F.reverse(digits(text)), "")
    doubled = F.transform(places, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        F.element_at(F.array(*[F.lit(x) for x in (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)]), d.cast("int") + 1)))
    return F.aggregate(doubled, F.lit(0), lambda a, x: a + x) % 10 == 0


def mod97(text: Column) -> Column:
    """Whether ``text`` passes the mod-97 check of IBANs: its first four characters go last, letters count from 10."""
    plain = F.replace(text, F.lit(" "))
    turned = F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4))
    value = lambda c: F.conv(c, 36, 10).cast("int")
    return F.aggregate(F.split(turned, ""), F.lit(0), lambda a, c: (
        a * F.when(value(c) > 9, 100).otherwise(10) + value(c)) % 97) == 1


def count_between(text: Column, low: int, high: int) -> Column:
    return F.length(digits(text)).between(low, high)


BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"


@dataclass(frozen=True)
class Kind:
    """A pattern, the check of a match, its score without context, and the words that add to it.

    Every text with a match also matches ``needs``, a quicker pattern.
    """

    name: str
    pattern: str
    check: Callable[[Column], Column]
    needs: str
    score: float = 1.0
    context: str = ""
    bonus: float = 0.0


#: Countries by the number of characters in their IBANs, so that a match ends where the IBAN does.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC",
    32: "LC", 33: "RU"}
IBAN = "|".join(f"(?:{names.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{size - 4}}}+" for size, names in IBAN_COUNTRIES.items())
LOCAL = "[A-Za-z0-9._%+-]"
KINDS = (
    Kind("email", rf"(?:\G|(?<!{LOCAL})){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", lambda m: F.lit(True), "@[A-Za-z0-9-]"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", lambda m: m.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}\z"), r"[0-9]\.[0-9]"),
    Kind("card", r"(?:\G|(?<![0-9]))[0-9](?:[ -]?[0-9]){13,}+", lambda m: count_between(m, 14, 19) & luhn(m), "[0-9](?:[ -]?[0-9]){13}"),
    Kind("phone", r"\+[0-9](?:[ ().-]*+[0-9])++", lambda m: count_between(m, 10, 15), r"\+[0-9]"),
    Kind("iban", rf"(?<![A-Za-z0-9])(?:{IBAN})(?![A-Za-z0-9])", mod97, "[A-Z]{2}[0-9]{2}",
         score=0.8, context=r"(?i)iban|account|konto|compte|cuenta", bonus=0.2),
    Kind("secret", r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{20,}+", lambda m: m.rlike("[0-9]") & m.rlike("[A-Za-z]"),
         r"(?i)(?:token|secret|passw|key)[a-z\"']*\s*[:=]",
         score=0.3, context=r"(?i)(?:token|secret|password|passwd|api[_-]?key)[\"']?\s*[:=]\s*[\"']?\z", bonus=0.6),
    Kind("id_number", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", lambda m: F.lit(True), "-[0-9]{2}-",
         score=0.3, context=r"(?i)\b(?:ssn|social security|tax id|passport)\b", bonus=0.5),
)
BASE = ("email", "ip", "card", "phone")


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed a single time, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def spans(text: Column, kind: Kind, rank: int) -> Column:
    """An array of ``start, rank, end, kind, score`` for every confirmed match, in code points."""
    matches = F.regexp_extract_all(text, F.lit(kind.pattern), 0)
    between = F.split(text, kind.pattern)
    row_type = "struct<start:int,end:int,found:string,before:string>"

    def none_yet(at: Column, rows: str) -> Column:
        return F.struct(at.alias("at"), F.array().cast(rows).alias("rows"))

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["between"])
        end = start + F.length(pair["match"])
        row = F.struct(start.alias("start"), end.alias("end"), pair["match"].alias("found"),
                       F.right(pair["between"], F.lit(CONTEXT_CHARACTERS)).alias("before"))
        return F.struct(end.alias("at"), F.concat(state["rows"], F.array(row)).alias("rows"))

    def add_block(state: Column, block: Column) -> Column:
        placed = F.aggregate(block, none_yet(state["at"], f"array<{row_type}>"), add)
        return once(placed, lambda p: F.struct(p["at"].alias("at"), F.concat(state["rows"], F.array(p["rows"])).alias("rows")))

    pairs = F.zip_with(F.slice(between, 1, F.size(matches)), matches,
                       lambda b, m: F.struct(b.alias("between"), m.alias("match")))
    blocks = once(pairs, lambda p: F.transform(
        F.sequence(F.lit(0), F.floor(F.size(p) / BLOCK).cast("int")), lambda b: F.slice(p, b * BLOCK + 1, F.lit(BLOCK))))
    placed = F.flatten(F.aggregate(blocks, none_yet(F.lit(0), f"array<array<{row_type}>>"), add_block)["rows"])
    score = lambda r: F.lit(kind.score) + (
        F.when(r["before"].rlike(kind.context), kind.bonus).otherwise(0.0) if kind.context else 0.0)
    good = F.filter(placed, lambda r: kind.check(r["found"]) & (score(r) >= THRESHOLD))
    rows = F.transform(good, lambda r: F.struct(
        r["start"].alias("start"), F.lit(rank).alias("rank"), r["end"].alias("end"), F.lit(kind.name).alias("kind"),
        score(r).alias("score")))
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string,score:double>>")
    return F.when(text.rlike(kind.needs), rows).otherwise(none)


def find_private_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``found``: all spans of each text by start, then kind; a null text has none."""
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", F.sort_array(F.concat(*[spans(text, k, i) for i, k in enumerate(KINDS)])).alias("found"))


def as_text(found: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
