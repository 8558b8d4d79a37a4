import random

import pytest

from rankflow.operators import audience as A


@pytest.fixture(scope="module")
def graph(spark):
    # Made up for the test: a small random graph with repeats, self-loops and a hub.
    rng = random.Random(5)
    edges = [(f"v{rng.randrange(40)}", f"v{rng.randrange(12)}") for _ in range(150)] + [(f"v{i}", "hub") for i in range(20)]
    edges += edges[:10] + [("v1", "v1")]
    return edges, spark.createDataFrame(edges, "src STRING, dst STRING")


def followers_of(edges):
    out = {}
    for s, d in edges:
        if s != d:
            out.setdefault(d, set()).add(s)
    return out


def test_joint_audience_is_the_greedy_choice(graph):
    edges, df = graph
    left, reached, want = followers_of(edges), set(), []
    for place in range(1, 21):
        best = min(left, key=lambda v: (-len(left[v] - reached), v))
        gain = len(left[best] - reached)
        if not gain:
            break
        reached |= left[best]
        want.append((place, best, gain, len(reached)))
    assert [tuple(r) for r in A.joint_audience(df).orderBy("place").collect()] == want


def test_scores_of_hubs_and_authorities(graph):
    edges, df = graph
    names = {v for e in edges for v in e}
    hub, authority = {v: float(any(s == v for s, _ in edges)) for v in names}, dict.fromkeys(names, 0.0)
    for _ in range(200):
        before = {**{("h", v): x for v, x in hub.items()}, **{("a", v): x for v, x in authority.items()}}
        authority = {v: sum(hub[s] for s, d in edges if d == v) for v in names}
        authority = {v: x / max(authority.values()) for v, x in authority.items()}
        hub = {v: sum(authority[d] for s, d in edges if s == v) for v in names}
        hub = {v: x / max(hub.values()) for v, x in hub.items()}
        after = {**{("h", v): x for v, x in hub.items()}, **{("a", v): x for v, x in authority.items()}}
        if max(abs(after[k] - before[k]) for k in after) < 1e-6:
            break
    got = {r["vertex"]: (r["hub"], r["authority"]) for r in A.hubs_and_authorities(df).collect()}
    assert got == {v: pytest.approx((hub[v], authority[v]), abs=1e-9) for v in names}


def test_empty_graph(spark):
    none = spark.createDataFrame([], "src STRING, dst STRING")
    assert A.joint_audience(none).count() == 0
    assert A.follower_overlap(none).count() == 0
    assert A.hubs_and_authorities(none).count() == 0
    assert A.reach_by_hops(none, spark.createDataFrame([("a",)], "seed STRING")).count() == 0


def test_a_long_chain_is_followed_to_its_end(spark):
    chain = spark.createDataFrame([(f"{i + 1}", f"{i}") for i in range(12)] + [("5", "0"), ("0", "3")], "src STRING, dst STRING")
    rows = A.reach_by_hops(chain, spark.createDataFrame([("0",), (None,), ("0",)], "seed STRING")).orderBy("hops").collect()
    assert [(r["hops"], r["accounts"]) for r in rows] == [(1, 2), (2, 2), (3, 2), (4, 2), (5, 1), (6, 1), (7, 1), (8, 1)]


def test_hub_scores_shuffle_only_sums(graph, monkeypatch):
    """Links and scores are joined where they lie."""
    save, plans = A.save_in_order, []
    monkeypatch.setattr(A, "save_in_order", lambda rows, *args: plans.append(rows._jdf.queryExecution().executedPlan().toString()) or save(rows, *args))
    _, df = graph
    A.hubs_and_authorities(df, tolerance=0.5)
    assert plans and all(p.count("Exchange") == 1 and "Exchange hashpartitioning(dst" in p for p in plans)
