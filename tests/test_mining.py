import itertools
from collections import Counter

import pytest

from tests.oracle import duck
from wingspan.plans import mining

def baskets_and_sequences(base):
    d = duck(base, f"""WITH c AS (SELECT * FROM flight_history QUALIFY row_number() OVER (
        PARTITION BY FlightDate, Carrier, FlightNum, Origin ORDER BY loaded_at DESC, record_id DESC) = 1)
        SELECT TailNum, FlightDate, list(Origin ORDER BY CRSDepTime, FlightNum, Origin, Dest) o,
               arg_max(Dest, (CRSDepTime, FlightNum, Origin, Dest)) last
        FROM c WHERE TailNum IS NOT NULL AND CRSDepTime IS NOT NULL AND Cancelled = 0 GROUP BY ALL""")
    seqs = [list(o) + [last] for o, last in zip(d.o, d["last"])]
    return [set(s) for s in seqs], seqs


def test_itemsets_brute_force_up_to_pairs(spark, sf0001):
    d = duck(sf0001, """WITH c AS (SELECT * FROM flight_history QUALIFY row_number() OVER (
        PARTITION BY FlightDate, Carrier, FlightNum, Origin ORDER BY loaded_at DESC, record_id DESC) = 1)
        SELECT TailNum, FlightDate, list(Origin) o, list(Dest) d FROM c WHERE TailNum IS NOT NULL AND Cancelled = 0 GROUP BY ALL""")
    baskets = [set(o) | set(x) for o, x in zip(d.o, d.d)]
    n = len(baskets)
    c1 = Counter(a for b in baskets for a in b)
    c2 = Counter(p for b in baskets for p in itertools.combinations(sorted(b), 2))
    got = mining.tail_day_airport_itemsets(spark, sf0001).toPandas()
    sets = {tuple(i): f for k, i, f in zip(got.kind, got["items"], got.freq) if k == "itemset"}
    want = {(a,): v for a, v in c1.items() if v >= 0.01 * n}
    want.update({p: v for p, v in c2.items() if v >= 0.01 * n})
    assert {k: v for k, v in sets.items() if len(k) <= 2} == want
    for _, r in got[got.kind == "rule"].iterrows():
        if len(r["items"]) == 1:
            a, b = r["items"][0], r.consequent
            assert r.confidence == pytest.approx(c2[tuple(sorted((a, b)))] / c1[a])
            assert r.confidence >= 0.3


def test_sequences_brute_force_up_to_pairs(spark, sf0001):
    _, seqs = baskets_and_sequences(sf0001)
    n = len(seqs)

    def contains(s, p):
        it = iter(s)
        return all(any(x == y for y in it) for x in p)

    res = mining.tail_route_sequences(spark, sf0001).toPandas()
    got = {tuple(p): f for p, f in zip(res.pattern, res.freq)}
    items = sorted({a for s in seqs for a in s})
    c1 = {(a,): sum(a in s for s in seqs) for a in items}
    want = {k: v for k, v in c1.items() if v >= 0.01 * n}
    frequent = [k[0] for k in want]
    for a in frequent:
        for b in frequent:
            v = sum(contains(s, (a, b)) for s in seqs)
            if v >= 0.01 * n:
                want[(a, b)] = v
    assert {k: v for k, v in got.items() if len(k) <= 2} == want
