import heapq
from collections import defaultdict, deque

import pytest

from tests.oracle import assert_matches, duck
from wingspan.plans import graph


@pytest.mark.parametrize("job,sql", [
    (graph.airport_pagerank, graph.PAGERANK_SQL),
    (graph.airport_components, graph.COMPONENTS_SQL),
    (graph.airport_triangles, graph.TRIANGLES_SQL),
    (graph.airport_neighbor_delay, graph.NEIGHBOR_DELAY_SQL),
    (graph.carrier_subgraph_top_airports, graph.SUBGRAPH_SQL),
], ids=["pagerank", "components", "triangles", "neighbor_delay", "subgraph"])
def test_graph_matches_sql(spark, sf0001, job, sql):
    assert_matches(job(spark, sf0001), sf0001, sql)


def edges(base):
    return duck(base, "SELECT Origin, Dest, Distance FROM flight_history")


def test_shortest_distance_brute_force(spark, sf0001):
    e = edges(sf0001)
    src = e.Origin.value_counts().sort_index().sort_values(ascending=False, kind="stable").index[0]
    w = e.dropna(subset=["Distance"]).groupby(["Origin", "Dest"]).Distance.min()
    adj = defaultdict(list)
    for (a, b), d in w.items():
        adj[a].append((b, d))
    best = {src: (0.0, 0)}
    pq = [(0.0, 0, src)]
    while pq:
        d, h, v = heapq.heappop(pq)
        if best.get(v) != (d, h):
            continue
        for b, x in adj[v]:
            cand = (d + x, h + 1)
            if b not in best or cand < best[b]:
                best[b] = cand
                heapq.heappush(pq, (cand[0], cand[1], b))
    got = {r.airport: (r.miles, r.hops) for r in graph.airport_shortest_distance(spark, sf0001).collect()}
    airports = set(e.Origin) | set(e.Dest)
    assert set(got) == airports
    for a in airports:
        want = best.get(a)
        if want is None:
            assert got[a] == (None, None)
        else:
            assert got[a][0] == pytest.approx(want[0]) and got[a][1] == want[1]


def test_reachability_brute_force(spark, sf0001):
    e = edges(sf0001)
    adj = defaultdict(set)
    for a, b in zip(e.Origin, e.Dest):
        adj[a].add(b)
    want = {}
    for s in set(e.Origin) | set(e.Dest):
        seen, q = {}, deque([(b, 1) for b in adj[s]])
        while q:
            v, h = q.popleft()
            if v in seen:
                continue
            seen[v] = h
            q.extend((b, h + 1) for b in adj[v] if b not in seen)
        for v, h in seen.items():
            want[(s, v)] = h
    got = {(r.src, r.dst): r.min_hops for r in graph.airport_reachability(spark, sf0001).collect()}
    assert got == want
