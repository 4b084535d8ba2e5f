import hashlib
import heapq
import random
from collections import defaultdict

from edgestream.llm.prefix_tree import prefix_tree
from edgestream.llm.turn_repair import cheapest_edits, find_edits, repair_report, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string"


def plain_edits(codes):
    """The cheapest and then least edits, by trying states in order of (cost, edits)."""
    follow = {"": "u", "s": "u", "u": "a", "a": "u"}
    legal = {("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")}
    heap, done = [(0, "", 0, "")], set()
    while heap:
        cost, edits, i, last = heapq.heappop(heap)
        if i == len(codes) and last in ("", "a"):
            return cost, edits
        if (i, last) in done:
            continue
        done.add((i, last))
        heapq.heappush(heap, (cost + 5, edits + "I", i, follow[last]))
        if i < len(codes):
            heapq.heappush(heap, (cost + 2, edits + "D", i + 1, last))
            own = 5 if codes[i].isupper() else 0
            if codes[i] != "-":
                heapq.heappush(heap, (cost + own + 1, edits + "R", i + 1, follow[last]))
                if (last, codes[i].lower()) in legal:
                    heapq.heappush(heap, (cost + own, edits + "K", i + 1, codes[i].lower()))


def test_edits_equal_a_plain_search():
    pick = random.Random(3)
    for n in [*range(9)] * 60 + [40, 150]:
        codes = "".join(pick.choices("suaxSUAX-", k=n))
        assert cheapest_edits(codes) == plain_edits(codes), codes


# Made-up turns with faults of every kind, nulls, ties and repeated rows.
TURNS = [(1, 0, "system", "Be kind."), (1, 1, "user", "Why?"), (1, 2, "assistant", "It helps."),
         (2, None, "user", "First."), (2, 3, "user", "no end"), (2, 3, "user", "no end"), (2, 7, "bot", "Yes!"), (2, 7, None, None),
         (3, 1, "assistant", " \n"), (None, 1, "user", "Who am I?"), (None, 2, "assistant", "Nobody. ")]


def test_faults_and_repaired_turns(spark):
    turns = spark.createDataFrame(TURNS, SCHEMA).selectExpr("*", "'x' as digest", "'y' as found")
    ids = spark.createDataFrame([(1,), (4,), (4,)], "conv_id long")
    rows = {r.conv_id: r for r in repair_report(turns, ids).collect()}
    assert {k: tuple(r[1:8]) for k, r in rows.items() if k != 2} == {
        1: (0, 0, 0, 0, 0, 0, "KKK"), 3: (0, 1, 0, 0, 0, 2, "D"), 4: (0, 0, 0, 0, 0, 0, ""), None: (0, 0, 0, 0, 0, 0, "KK")}
    assert tuple(rows[2][1:6]) == (3, 1, 1, 1, 4)
    # In conversation 2 the turn of 7 without a role comes first; one answer is left for the question.
    assert (rows[2].cost, rows[2].audit) == plain_edits("uU--x")
    assert rows[1].repaired_sha256 == hashlib.sha256(b"system:Be kind.\nuser:Why?\nassistant:It helps.").hexdigest()
    assert rows[2].repaired_sha256 == hashlib.sha256(b"user:First.\nassistant:Yes!").hexdigest()
    assert rows[3].repaired_sha256 == rows[4].repaired_sha256 == hashlib.sha256(b"").hexdigest()
    found = repaired_turns(turns).orderBy("conv_id", "place").collect()
    assert [tuple(r) for r in found if r.conv_id == 2] == [(2, 0, None, "K", "user", "First."), (2, 1, 7, "R", "assistant", "Yes!")]
    assert repair_report(turns.limit(0)).count() == repaired_turns(turns.limit(0)).count() == 0


def test_a_long_conversation_is_repaired_whole(spark):
    turns = spark.range(30_001).selectExpr(
        "1 as conv_id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') as role", "concat('number ', id, '.') as text")
    row = find_edits(turns).first()
    assert row.cost == 2 and row.audit.count("K") == 30_000 and row.audit.count("D") == 1


def plain_tree(conversations):
    nodes = defaultdict(list)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            nodes[tuple(turns[:d])].append(conv)
    out = {}
    for node, members in nodes.items():
        below = [n for n in nodes if n[:len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[:-1] == n for m in below)]
        ends = ",".join(str(c) for c in sorted(members) if len(conversations[c]) == len(node))
        out[min(members), len(node)] = (
            min(nodes[node[:-1]]) if node else None, len(members), len(children), len(leaves),
            sum((len(nodes[n]) - 1) * len(n[-1][1]) for n in below if n), hashlib.sha256(ends.encode()).hexdigest())
    return out


def test_prefixes_equal_a_plain_tree(spark):
    pick = random.Random(5)
    lines = [("user", "a"), ("assistant", "éé"), ("", ""), ("user", "long text")]
    conversations = {c: pick.choices(lines, k=pick.choice([0, 1, 2, 3, 5, 8])) for c in range(-3, 90)}
    conversations |= {c: [("user", "a")] * 4 for c in range(100, 140)}
    rows = [(c, t, role or None, text or None) for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    rows += [(None, 1, "user", "no conversation")]
    pick.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    turns = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as node", "2 as depth").repartition(5)
    found = prefix_tree(turns, ids).collect()
    assert {(r.conv_id, r.depth): tuple(r)[2:] for r in found} == plain_tree(conversations)
    assert len(found) == len(plain_tree(conversations))
    assert prefix_tree(turns.limit(0)).count() == 0
