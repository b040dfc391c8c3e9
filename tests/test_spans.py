"""Span joins against brute force over small generated layers, copies included."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from spanscope.operators import spans
from spanscope.schema import STORED_SCHEMA


def rows_strategy(max_len=400, shortest=0):
    span = st.tuples(
        st.sampled_from(["d1", "d2"]), st.integers(0, max_len), st.integers(shortest, 60), st.integers(0, 5),
    )
    return st.lists(span, min_size=0, max_size=25)


def to_rows(spec, annot_type):
    out = []
    for i, (doc, start, length, copies) in enumerate(spec):
        row = (doc, "s", annot_type, start, start + length, i, None)
        out.extend([row] * (1 + copies % 2))
    return out


def brute(left, right, test):
    return sorted(l for l in left if any(l[0] == r[0] and test(l, r) for r in right))


def df(spark, rows):
    return spark.createDataFrame(rows, STORED_SCHEMA)


@settings(max_examples=15, deadline=None)
@given(a=rows_strategy(5000), b=rows_strategy(5000))
def test_contained_in_and_contains(spark, a, b):
    left, right = to_rows(a, "x"), to_rows(b, "y")
    inside = lambda l, r: r[3] <= l[3] and l[4] <= r[4]
    got = sorted(tuple(r) for r in spans.contained_in(df(spark, left), df(spark, right)).collect())
    assert got == brute(left, right, inside)
    encloses = lambda l, r: l[3] <= r[3] and r[4] <= l[4]
    got = sorted(tuple(r) for r in spans.contains(df(spark, left), df(spark, right)).collect())
    assert got == brute(left, right, encloses)


@settings(max_examples=15, deadline=None)
@given(a=rows_strategy(shortest=-20), b=rows_strategy(shortest=-20), distance=st.integers(1, 80))
def test_before_and_after(spark, a, b, distance):
    """Spans that end before they start included."""
    left, right = to_rows(a, "x"), to_rows(b, "y")
    got = sorted(tuple(r) for r in spans.before(df(spark, left), df(spark, right), distance).collect())
    assert got == brute(left, right, lambda l, r: 0 <= r[3] - l[4] < distance)
    got = sorted(tuple(r) for r in spans.after(df(spark, left), df(spark, right), distance).collect())
    assert got == brute(left, right, lambda l, r: 0 <= l[3] - r[4] < distance)


def test_distance_edges(spark):
    # gaps of -1, 0, 29 and 30 between a mention end and an anchor start, distance 30
    anchor = [("d", "s", "a", 100, 105, 0, None)]
    mentions = [("d", "s", "m", 90, 101, 1, None), ("d", "s", "m", 90, 100, 2, None),
                ("d", "s", "m", 60, 71, 3, None), ("d", "s", "m", 60, 70, 4, None)]
    got = sorted(r["annot_id"] for r in spans.before(df(spark, mentions), df(spark, anchor), 30).collect())
    assert got == [2, 3]


def test_containment_edges(spark):
    outer = [("d", "s", "o", 10, 20, 0, None), ("e", "s", "o", 0, 100, 0, None)]
    inner = [("d", "s", "i", 10, 20, 1, None), ("d", "s", "i", 12, 15, 2, None), ("d", "s", "i", 12, 15, 2, None),
             ("d", "s", "i", 9, 15, 3, None)]
    got = sorted(r["annot_id"] for r in spans.contained_in(df(spark, inner), df(spark, outer)).collect())
    assert got == [1, 2, 2]  # equal bounds match; copies kept; other documents never match


def test_either_distinct(spark):
    a = [("d", "s", "m", 1, 2, 0, None)]
    both = spans.either(df(spark, a), df(spark, a))
    assert both.count() == 1
    assert spans.either(df(spark, a), df(spark, a), distinct=False).count() == 2


@settings(max_examples=10, deadline=None)
@given(a=rows_strategy(5000))
def test_overlapping_pairs(spark, a):
    rows = list({r[:6]: r for r in to_rows(a, "x")}.values())
    got = sorted((r["a_annot_id"], r["b_annot_id"]) for r in spans.overlapping_pairs(df(spark, rows)).collect())
    want = []
    for x in rows:
        for y in rows:
            if x[0] == y[0] and x[3] < y[4] and y[3] < x[4] and (x[3], x[4], x[5], x[2]) < (y[3], y[4], y[5], y[2]):
                want.append((x[5], y[5]))
    assert got == sorted(want)


def test_cooccurrence_pairs_never_pair_a_mention_with_itself(spark):
    scope = [("d", "s", "sentence", 0, 50, 0, None)]
    m = [("d", "p", "gene", 1, 5, 1, None), ("d", "p", "gene", 10, 15, 2, None), ("d", "p", "gene", 10, 15, 2, None)]
    pairs = spans.cooccurrence_pairs(df(spark, m), df(spark, m), df(spark, scope)).collect()
    assert sorted((r["l_annot_id"], r["r_annot_id"]) for r in pairs) == [(1, 2), (2, 1)]


def test_nearest_span_against_brute_force(spark):
    from spanscope.operators.nearest import nearest_span

    rnd = random.Random(3)
    q, t = [], []
    for i in range(60):
        s = rnd.randint(0, 300)
        q.append(("d%d" % (i % 3), i, s, s + rnd.randint(0, 8)))
    for i in range(40):
        s = rnd.randint(0, 300)
        t.append(("d%d" % (i % 2), i, s, s + rnd.randint(0, 8), "g%d" % i))
    qd = spark.createDataFrame(q, "doc_id string, annot_id long, start_offset long, end_offset long")
    td = spark.createDataFrame(t, "doc_id string, annot_id long, start_offset long, end_offset long, identifier string")
    got = {(r["doc_id"], r["annot_id"]): (r["t_annot_id"], r["gap"]) for r in nearest_span(qd, td).collect()}
    for doc, qid, s, e in q:
        cands = [(max(0, ts - e, s - te), ts, tid) for d, tid, ts, te, _ in t if d == doc]
        want = (min(cands)[2], min(cands)[0]) if cands else (None, None)
        assert got[(doc, qid)] == want
