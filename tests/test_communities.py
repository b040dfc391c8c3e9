"""Communities against the Louvain method on one machine."""

import random
from collections import defaultdict

from spanscope.operators.graph import communities


def modularity(edges, community):
    total = sum(w for _, _, w in edges)
    inside, degree = defaultdict(float), defaultdict(float)
    for a, b, w in edges:
        degree[community[a]] += w
        degree[community[b]] += w
        if community[a] == community[b]:
            inside[community[a]] += w
    return sum(inside[c] / total - (degree[c] / (2 * total)) ** 2 for c in degree)


def louvain(edges):
    """The community of each node: nodes move one by one until none gains, then communities become nodes."""
    total = 2 * sum(w for _, _, w in edges)
    links = defaultdict(lambda: defaultdict(float))
    for a, b, w in edges:
        links[a][b] += w
        links[b][a] += w
    member = {node: node for node in links}
    while True:
        own = {node: node for node in links}
        degree = {node: sum(near.values()) for node, near in links.items()}
        size, moving = dict(degree), True
        while moving:
            moving = False
            for node, near in links.items():
                pull = defaultdict(float, {own[node]: 0.0})
                for other, w in near.items():
                    if other != node:
                        pull[own[other]] += w
                size[own[node]] -= degree[node]
                gain = {c: w - degree[node] * size[c] / total for c, w in pull.items()}
                best = max(gain, key=gain.get)
                if gain[best] > gain[own[node]] + 1e-9:
                    own[node], moving = best, True
                size[own[node]] += degree[node]
        if len(set(own.values())) == len(own):
            return member
        member = {node: own[c] for node, c in member.items()}
        merged = defaultdict(lambda: defaultdict(float))
        for node, near in links.items():
            for other, w in near.items():
                merged[own[node]][own[other]] += w
        links = merged


def check(edges, found):
    assert found.keys() == {node for a, b, _ in edges for node in (a, b)}
    assert all(name == min(node for node, other in found.items() if other == name) for name in set(found.values()))
    assert modularity(edges, found) >= 0.8 * modularity(edges, louvain(edges))


def test_planted_groups_and_a_star(spark):
    rnd = random.Random(4)
    edges = [(f"n{a:02}", f"n{b:02}", 1.0) for a in range(40) for b in range(a) if rnd.random() < (0.7 if a % 4 == b % 4 else 0.04)]
    edges += [("hub", f"leaf{i}", 2.0) for i in range(30)]
    df = spark.createDataFrame(edges, "a string, b string, w double")
    found = {row.node: row.community for row in communities(df, "a", "b", "w").collect()}
    check(edges, found)
    assert {found[f"leaf{i}"] for i in range(30)} == {"hub"} == {name for node, name in found.items() if node[0] != "n"}
    assert communities(df.limit(0), "a", "b", "w").count() == 0
