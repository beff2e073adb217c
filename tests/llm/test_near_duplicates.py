"""Near-duplicate texts and components against brute force."""

import itertools
import random

from epiflow.llm.common import with_maybe
from epiflow.llm.components import connected_components
from epiflow.llm.minhash_dedup import drop_near_duplicates, group_near_duplicates, looked_up
from tests.llm.conftest import prose


def groups_of(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n
    for a, b in links:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    return {n: find(n) for n in nodes}


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, n) for n in range(200, 260)] + [(3, 3), (5, 4), (4, 5)]
    random.Random(1).shuffle(links)
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {n: c for n, c in groups_of({x for link in links for x in link}, links).items() if n != 3}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_duplicates_match_brute_force(spark):
    texts = {}
    for family in range(12):
        words = prose(family, 120).split()
        for copy in range(8):
            draw = random.Random(100 * family + copy)
            edited = [f"new{draw.randrange(10 ** 6)}" if draw.random() < 0.004 * copy else w for w in words]
            texts[len(texts)] = " ".join(edited).upper() if copy == 3 else " ".join(edited)
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    sets = {i: shingles(t) for i, t in texts.items()}
    links = [(a, b) for a, b in itertools.combinations(texts, 2)
             if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    want = groups_of(texts, links)
    got = {r.doc_id: r for r in group_near_duplicates(rows).collect()}
    assert {i: r.component_id for i, r in got.items()} == want
    assert {i: r.n_shingles for i, r in got.items()} == {i: len(s) for i, s in sets.items()}
    assert all(r.kept == (r.component_id == i) for i, r in got.items())


def test_a_text_in_many_buckets_is_looked_up_once(spark):
    members = spark.range(300).selectExpr("id % 30 as bucket", "id % 20 as doc_id", "id % 2 = 0 as in_largest")
    texts = spark.range(25).selectExpr("id as doc_id", "id * 10 as size")
    got = looked_up(members, texts).collect()
    assert {r.doc_id: r["size"] for r in got} == {i: 10 * i for i in range(20)} and len(got) == 20
    places = sorted((p.bucket, r.doc_id, p.in_largest) for r in got for p in r.places)
    assert places == sorted(map(tuple, members.collect()))


def test_odd_documents_stay_apart(spark, odd_documents):
    got = group_near_duplicates(odd_documents).collect()
    assert len(got) == 9 and all(r.component_id == r.doc_id and r.kept for r in got)
    assert {r.doc_id: r.n_shingles for r in got if r.doc_id in (2, 3, 4, 7)} == {2: 0, 3: 0, 4: 0, 7: 1}
    kept = drop_near_duplicates(odd_documents)
    assert kept.columns == odd_documents.columns and kept.count() == 8
    assert group_near_duplicates(odd_documents.limit(0)).count() == 0


def test_documents_without_an_id_stay(spark):
    rows = [(1, prose(1, 50)), (2, prose(1, 50)), (None, prose(1, 50)), (None, prose(1, 50)), (None, prose(3, 50))]
    rows = spark.createDataFrame(rows, "doc_id long, text string")
    got = group_near_duplicates(rows).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in got) == [(0, 0, True)] * 3 + [(1, 1, True), (2, 1, False)]
    assert sorted(r.doc_id or 0 for r in drop_near_duplicates(rows).collect()) == [0, 0, 0, 1]


def test_only_keys_that_do_not_occur_are_ruled_out(spark):
    rows = spark.range(20_000).withColumnRenamed("id", "doc_id").union(spark.createDataFrame([(None,)], "doc_id long"))
    wanted = rows.where("doc_id % 37 = 0 or doc_id is null")
    got = {(r.doc_id, r.maybe) for r in with_maybe(rows, "doc_id", wanted).collect()}
    assert len(got) == 20_001 and (None, False) in got
    assert all((i, True) in got for i in range(0, 20_000, 37)) and sum(maybe for _, maybe in got) < 600
