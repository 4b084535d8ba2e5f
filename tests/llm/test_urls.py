import numpy as np
import pytest

from edgestream.llm.url_filter import RULES, host_edges, judge_urls, page_rank

SCHEMA = "page_id long, url string, html string"


def test_rules_hosts_and_odd_urls(spark):
    urls = ["http://A.example.NET/en/1?x", "http://a.example.net/de", "http://badexample.com/de/1", "https://m.example.com/de/x#y",
            "http://x.org/fr/", "http://x.org/fr", None, "no host", "http://", "a://b?c://d/e"]
    rows = {r.page_id: r for r in judge_urls(spark.createDataFrame(
        [(i, u, None) for i, u in enumerate(urls)], SCHEMA)).collect()}
    assert [rows[i].rule for i in range(10)] == ["example.net/en/", "net/", None, "example.com/de/", "org/fr/",
                                                 None, None, None, None, None]
    assert [rows[i].host for i in (0, 6, 7, 8, 9)] == ["a.example.net", "", "", "", "b"]
    assert rows[0].path == "/en/1" and rows[0].verdict == "allow" and rows[1].verdict == "block"
    assert rows[6].verdict == "allow"
    assert judge_urls(spark.createDataFrame([], SCHEMA)).count() == 0


def test_linking_to_blocked_hosts_brings_distrust(spark):
    pages = [(1, "http://spam.net/", ""), (2, "http://friend.info/", '<a href="http://spam.net/x">'),
             (3, "http://good.org/fr/", '<a href="//liked.info/">'), (4, "http://liked.info/", ""),
             (5, "http://alone.info/", '<a href="/own">'), (5, "http://alone.info/", '<a href="/own">')]
    rows = judge_urls(spark.createDataFrame(pages, SCHEMA), RULES).collect()
    assert {r.host: r.verdict for r in rows if r.rule is None} == {"friend.info": "block", "liked.info": "allow", "alone.info": "allow"}
    assert len(rows) == len(pages)


GRAPHS = [
    {("a", "b"): 2, ("a", "c"): 1, ("b", "c"): 1, ("c", "a"): 1, ("b", "d"): 3},
    {("a", "dead end"): 1},
    {(f"{i:02}", f"{i + 1:02}"): 1 for i in range(30)} | {("a", "00"): 1},
]


@pytest.mark.parametrize("edges", GRAPHS)
def test_ranks_are_near_the_direct_solution(spark, edges):
    hosts = sorted({h for e in edges for h in e})
    moves, restart = np.zeros((len(hosts), len(hosts))), np.array([h == "a" for h in hosts], float)
    for (s, d), w in edges.items():
        moves[hosts.index(d), hosts.index(s)] += w
    total = moves.sum(axis=0)
    moves = np.where(total > 0, moves / np.where(total > 0, total, 1), restart[:, None])
    want = np.linalg.solve(np.eye(len(hosts)) - 0.85 * moves, 0.15 * restart)
    found = dict(page_rank(spark.createDataFrame([(s, d, w) for (s, d), w in edges.items()], "src string, dst string, links long"),
                           spark.createDataFrame([("a", 5)], "host string, weight long")).collect())
    assert sum(found.values()) == pytest.approx(1)
    assert sum(abs(found.get(h, 0) - x) for h, x in zip(hosts, want)) < 0.02


def test_names_under_a_shared_domain_are_strangers(spark):
    hosts = spark.createDataFrame([("a.co.uk", ""), ("b.a.co.uk", ""), ("x.github.io", "")], "host string, html string")
    assert {r.src for r in host_edges(hosts).collect()} == {"a.co.uk", "b.a.co.uk"}
