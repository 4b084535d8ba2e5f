import random
import re

from pyspark.sql import functions as F

from edgestream.llm import private_data

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+",
            "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def passes(kind, found):
    number = [int(c) for c in re.sub("[^0-9]", "", found)]
    if kind == "ip":
        return all(int(x) <= 255 for x in found.split("."))
    if kind == "phone":
        return 10 <= len(number) <= 15
    checked = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(number[::-1]))
    return kind == "email" or 14 <= len(number) <= 19 and checked % 10 == 0


def plain(text):
    found = [(m.start(), i, m.end(), k) for i, (k, p) in enumerate(PATTERNS.items())
             for m in re.finditer(p, text or "") if passes(k, m[0])]
    return ",".join(f"{k}:{a}:{b}" for a, _, b, k in sorted(found))


def spans(spark, texts, only_base=False):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    found = private_data.find_private_data(docs)
    if only_base:
        found = found.withColumn("found", F.filter("found", lambda s: s["kind"].isin(*private_data.BASE)))
    rows = found.select("doc_id", private_data.as_text(F.col("found")).alias("spans")).collect()
    return [r.spans for r in sorted(rows)]


def test_base_kinds_equal_plain_search(spark):
    # All addresses and numbers are made up.
    random.seed(3)
    texts = [None, "", "a@b.com_x@y.z a.b@@c.d é@é x@y x@y.z.", "1.2.3.4.5.6.7.8 256.1.1.1 001.02.3.255 1.2.3",
             "10.0.0.1 127.0.0.1, 192.168.0.1 0.0.0.0 00.1.000.2 0256.0.0.1 1.0.0.00",
             "4111 1111 1111 1111 and 4111-1111-1111-1111-9999 +1 (407) 555-7710", "+1234567890123456 +12 345 6789 01"]
    texts += ["".join(random.choice("12 3.4@a-+( )b_é%") for _ in range(random.choice([30, 200]))) for _ in range(1500)]
    assert spans(spark, texts, only_base=True) == [plain(t) for t in texts]


def test_further_kinds_need_checksum_or_context(spark):
    # Made-up account numbers and credentials; the first account passes mod-97, the second does not.
    texts = ["GB82 WEST 1234 5698 7654 32", "GB83 WEST 1234 5698 7654 32", 'token = "34cf1be9225426587b06121cb35"',
             "commit 34cf1be9225426587b06121cb35", "SSN 123-45-6789", "part 123-45-6789"]
    assert spans(spark, texts) == ["iban:0:27", "", "secret:9:36", "", "id_number:4:15", ""]


def test_ibans_end_where_their_country_says(spark):
    # Published sample account numbers; the text after them is made up.
    ibans = ["GB82 WEST 1234 5698 7654 32", "DE89370400440532013000", "FR14 2004 1010 0505 0001 3M02 606", "NO93 8601 1117 947"]
    after = [" The", " BIC DEUTDEFF", " 100 EUR", " A", ", B", f" {ibans[0]}"]
    found = spans(spark, [x + y for x in ibans for y in after])
    for text, (iban, rest) in zip(found, [(x, y) for x in ibans for y in after]):
        expected = [f"iban:0:{len(iban)}"] + [f"iban:{len(iban) + 1}:{len(iban) + len(rest)}"] * (rest == after[-1])
        assert [x for x in text.split(",") if x.startswith("iban")] == expected


def test_many_matches_stand_where_a_plain_search_finds_them(spark):
    # Made-up addresses, in numbers around whole blocks of matches and far above.
    texts = [" é ".join(f"u{i}@a.example" for i in range(n)) for n in (127, 128, 129, 256, 30_000)]
    assert spans(spark, texts, only_base=True) == [plain(t) for t in texts]


def test_long_runs_take_linear_time(spark, odd_docs, no_docs):
    assert spans(spark, ["a" * 300_000, "1" * 300_000, "1 " * 100_000, "a@" * 100_000])[0] == ""
    assert private_data.find_private_data(odd_docs).count() == odd_docs.count()
    assert private_data.find_private_data(no_docs).count() == 0
