import random
from collections import defaultdict

from edgestream.operators.communities import communities
from edgestream.plans import reports

PAIRS = "from_user string, to_user string, weight long"


def undirected(pairs):
    links = defaultdict(int)
    for a, b, w in pairs:
        if a != b:
            links[min(a, b), max(a, b)] += w
    return links


def modularity(links, home):
    total, inside, degrees = sum(links.values()), 0, defaultdict(int)
    for (a, b), w in links.items():
        inside += w * (home[a] == home[b])
        degrees[home[a]] += w
        degrees[home[b]] += w
    return inside / total - sum((d / (2 * total)) ** 2 for d in degrees.values())


def one_by_one(links, seed=0):
    """Modularity when users move one after another, and then whole communities do, until nothing gains."""
    total, near = sum(links.values()), defaultdict(lambda: defaultdict(int))
    for (a, b), w in links.items():
        near[a][b] += w
        near[b][a] += w
    where, order = {u: u for u in near}, random.Random(seed)
    while True:
        home, degree = {u: u for u in near}, {u: sum(near[u].values()) for u in near}
        weight, busy, changed = dict(degree), True, False
        while busy:
            busy = False
            for u in order.sample(sorted(near), len(near)):
                reach = defaultdict(int, {home[u]: 0})
                for v, w in near[u].items():
                    reach[home[v]] += w * (v != u)
                weight[home[u]] -= degree[u]
                gain = {c: w - degree[u] * weight[c] / (2 * total) for c, w in reach.items()}
                best = max(gain, key=gain.get)
                if gain[best] > gain[home[u]] + 1e-9:
                    home[u], busy, changed = best, True, True
                weight[home[u]] += degree[u]
        if not changed:
            return modularity(links, where)
        where = {u: home[c] for u, c in where.items()}
        merged = defaultdict(lambda: defaultdict(int))
        for u in near:
            for v, w in near[u].items():
                merged[home[u]][home[v]] += w
        near = merged


def check(rows, pairs, least=0.9):
    links = undirected(pairs)
    home = {r.user_id: r.community_id for r in rows}
    assert len(rows) == len(home) and home.keys() == {u for link in links for u in link}
    groups = defaultdict(set)
    for user, c in home.items():
        groups[c].add(user)
    for r in rows:
        assert r.members == len(groups[r.community_id])
    near = defaultdict(set)
    for a, b in links:
        if home[a] == home[b]:
            near[a].add(b)
            near[b].add(a)
    for c, users in groups.items():
        assert c == min(users)
        reached, todo = {c}, [c]
        while todo:
            more = near[todo.pop()] - reached
            reached |= more
            todo += more
        assert reached == users
    assert modularity(links, home) >= least * one_by_one(links)
    return groups


def test_communities_of_the_log(spark, tiny):
    pairs = [(r.from_user, r.to_user, r.interactions) for r in reports.user_interactions_job(spark, tiny).collect()]
    check(reports.user_communities_job(spark, tiny).collect(), pairs)


def test_groups_chains_and_stars(spark):
    groups = [[f"{g}{i}" for i in range(6)] for g in "abcd"]
    pairs = [(x, y, 2) for g in groups for x in g for y in g if x <= y] + [("a0", "b0", 1), ("b1", "c1", 1), ("d2", "a3", 1)]
    pairs += [(f"{i:02}", f"{i + 1:02}", 1) for i in range(20)] + [("hub", f"h{i:02}", 1) for i in range(20)] + [("x", "y", 3), ("y", "x", 1)]
    found = check(communities(spark.createDataFrame(pairs, PAIRS)).collect(), pairs)
    assert all(set(g) in found.values() for g in groups)


def test_nobody_is_linked(spark):
    assert communities(spark.createDataFrame([("a", "a", 1)], PAIRS)).collect() == []
