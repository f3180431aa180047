"""Operators whose results follow from their rows: compared with plain statements on small tables."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlake.llm import mixing, sharding, simhash, topk, urlfilter
from marketlake.llm.tables import number_rows, with_next


def test_number_rows_is_the_sorted_position(spark):
    rows = spark.range(500).select((F.col("id") * 37 % 500).alias("id"), F.lit(1).alias("position_of_nothing"))
    found = number_rows(rows, ["id"]).collect()
    assert all(r.position == r.id for r in found) and len(found) == 500
    assert number_rows(rows.where("id < 0"), ["id"]).count() == 0


def test_with_next_follows_the_key_and_wraps(spark):
    keys = random.Random(3).sample(range(10**6), 300)
    rows = spark.createDataFrame([(k, f"t{k}") for k in keys] + [(None, "no key")], "k long, text string")
    found = {r.k: r.next_text for r in with_next(rows, "k", ["text"]).collect()}
    order = sorted(keys)
    assert found == {k: f"t{n}" for k, n in zip(order, order[1:] + order[:1])} | {None: "no key"}
    assert [r.next_text for r in with_next(rows.where(f"k = {keys[0]}"), "k", ["text"]).collect()] == [f"t{keys[0]}"]
    assert [r.next_text for r in with_next(rows.where("k is null"), "k", ["text"]).collect()] == ["no key"]


def _mixed(spark, rows, **more):
    table = spark.createDataFrame(rows, "doc_id long, source string, size long")
    weight = lambda rank: F.element_at(F.array(F.lit(5), F.lit(2), F.lit(1)), (rank % 3 + 1).cast("int"))
    return mixing.mix(table, weight, **more).collect()


def test_mix_meets_targets_within_the_cap(spark):
    rng = random.Random(5)
    sources = ["a"] * 300 + ["b"] * 80 + [None] * 80 + ["d"] * 40
    rows = [(i, s, int(rng.lognormvariate(5, 1))) for i, s in enumerate(sources)]
    found = _mixed(spark, rows)
    assert len(found) == len(rows) and {r.copies for r in found} <= {0, 1, 2}
    total = sum(r[2] for r in rows)
    assert sum({r.source: r.target for r in found}.values()) == pytest.approx(1.5 * total)
    for source in set(sources):
        own = [r for r in found if r.source == source]
        assert own[0].source_size == sum(r.size for r in own)
        assert own[0].target <= 2 * own[0].source_size + 1e-6
        assert sum(r.size * r.copies for r in own) == pytest.approx(own[0].target, rel=0.01)
    assert sorted(found) == sorted(_mixed(spark, rows))


def test_mix_of_odd_rows(spark):
    # Repeated rows, null ids, documents without words, a source of empty ones.
    rows = [(1, "a", 5), (1, "a", 5), (None, "a", 7), (2, None, 0), (3, "e", 0), (4, None, 9)]
    found = _mixed(spark, rows)
    assert len(found) == 6 and all(r.copies == 1 for r in found if r.size == 0)
    assert _mixed(spark, []) == []


def _least_capacity(sizes, shards):
    """Smallest largest sum over all ways to cut, by trying them."""
    cuts = combinations(range(1, len(sizes)), shards - 1)
    return min(max(sum(sizes[a:b]) for a, b in zip((0, *c), (*c, len(sizes)))) for c in cuts)


def test_smallest_capacity_against_all_cuts():
    rng = random.Random(1)
    for _ in range(200):
        sizes = [rng.randint(1, 30) for _ in range(rng.randint(4, 9))]
        assert sharding.smallest_capacity(sizes, [0] * 3) == _least_capacity(sizes, 3)
        begins = [0, *sharding.cuts(sizes, [0] * 3), len(sizes)]
        assert begins == sorted(begins)
        assert max(sum(sizes[a:b]) for a, b in zip(begins, begins[1:])) == _least_capacity(sizes, 3)


def test_shards_keep_groups_whole_and_slots_gapless(spark):
    rows = [(i, i % 70, 10 + i % 13) for i in range(600)] + [(None, 5, 1), (7, 7, 17)]
    table = spark.createDataFrame(rows, "id long, k long, size long")
    found = sharding.assign(table, F.xxhash64("k"), F.col("size"), 6, ["k", "id"]).collect()
    assert len(found) == len(rows)
    by_key, slots, sizes = {}, {}, {}
    for r in found:
        by_key.setdefault(r.k, set()).add(r.shard)
        slots.setdefault(r.shard, []).append(r.slot)
        sizes[r.shard] = sizes.get(r.shard, 0) + r.size
    assert all(len(s) == 1 for s in by_key.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert set(sizes) == set(range(6)) and max(sizes.values()) < 1.3 * min(sizes.values())
    assert sharding.assign(table.limit(0), F.xxhash64("k"), F.col("size"), 6, ["k", "id"]).count() == 0


@pytest.mark.parametrize("spread", [1, 4])
def test_topk_equals_a_full_search(spark, monkeypatch, spread):
    monkeypatch.setattr(topk, "BLOCK", 50)  # several blocks and query groups
    monkeypatch.setattr(topk, "QUERIES", 7)
    rng = np.random.default_rng(spread)
    vectors = (rng.normal(size=(400, 8)) * 1000 * rng.uniform(1, spread, (400, 1)) ** 3).astype(int)
    vectors[50:60] = vectors[0]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    table = spark.createDataFrame([*rows, (1000, None)], "vec_id long, vector array<long>")
    found = {(r.query_id, r.rank): (r.vec_id, r.score) for r in topk.search(table, F.col("vec_id") % 20 == 0, 5).collect()}
    for q in range(0, 400, 20):
        scores = vectors @ vectors[q]
        best = [i for i in np.lexsort((np.arange(400), -scores)) if i != q][:5]
        assert [found[q, k + 1] for k in range(5)] == [(i, scores[i]) for i in best]
    assert len(found) == 100


def test_topk_of_few_rows(spark):
    table = spark.createDataFrame([(0, [1, 2]), (1, [3, -4])], "vec_id long, vector array<long>")
    assert [tuple(r) for r in topk.search(table, F.col("vec_id") == 0, 5).collect()] == [(0, 1, 1, -5)]
    assert topk.search(table.limit(0), F.lit(True), 5).count() == 0


def test_valid_vectors(spark):
    rows = [([1.0, 2.0],), ([1.0, None],), ([float("nan")],), ([float("-inf")],), (None,)]
    table = spark.createDataFrame(rows, "v array<double>")
    assert [r[0] for r in table.select(topk.valid(F.col("v"))).collect()] == [True, False, False, False, False]


def test_simhash_groups_equal_a_full_comparison(spark):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(300)]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 200))) for _ in range(60)]
    for t in texts[:30]:
        parts = t.split()
        for _ in range(3):
            parts = parts[:]
            parts[rng.randrange(len(parts))] = "changed"
            texts.append(" ".join(parts))
    rows = [*enumerate([*texts, texts[0], "", None, "\n \t"])]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in simhash.near_duplicates(table, 3, 2).collect()}
    prints = np.array([simhash.fingerprint(t, 3) for _, t in rows])
    near = np.bitwise_count(prints[:, None] ^ prints[None]) <= 2
    labels = np.arange(len(rows))
    while (new := np.array([labels[n].min() for n in near])).tolist() != labels.tolist():
        labels = new
    assert [found[i].component_id for i, _ in rows] == labels.tolist()
    assert len(set(labels)) < len(rows) - 5
    assert found[len(rows) - 1].fingerprint == 0
    assert simhash.near_duplicates(table.limit(0), 3, 2).count() == 0


def test_fingerprint_counts_bits_over_all_shingles():
    from xxhash import xxh64_intdigest

    words = "A b c d e f g a b c".lower().split()
    hashes = [xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in range(8)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > 8)
    assert simhash.fingerprint("A b\x0bc d e\nf g a b  c", 3) % (1 << 64) == expected


RULES = {"org/": "allow", "bad.com/x/": "block", "bad.com/": "allow"}


def test_url_rules_and_links(spark):
    rows = [
        (1, "http://A.ok.org/x?u#v", '<a href="https://friend.net/1">'),
        (2, "https://www.bad.com/x/3", None),
        (3, "https://www.bad.com/x/4", ""),
        (4, "http://shady.net?q", "<a HREF='//www.BAD.com/de/'>"),
        (5, "http://friend.net", ""),
        (6, None, None),
        (7, "no scheme", ""),
        (7, "no scheme", ""),
        (8, "http://notorg/", ""),
    ]
    found = sorted(urlfilter.judge(spark.createDataFrame(rows, "page_id long, url string, html string"), RULES).collect())
    assert [(r.host, r.path, r.rule, r.verdict) for r in found] == [
        ("a.ok.org", "/x", "org/", "allow"),
        ("www.bad.com", "/x/3", "bad.com/x/", "block"),
        ("www.bad.com", "/x/4", "bad.com/x/", "block"),
        ("shady.net", "", None, "block"),
        ("friend.net", "", None, "allow"),
        ("", "", None, "allow"),
        ("", "", None, "allow"),
        ("", "", None, "allow"),
        ("notorg", "/", None, "allow"),
    ]
    assert found[4].trust > 0 and found[3].distrust > 0


def test_hosts_of_different_owners_are_not_linked(spark):
    urls = ["http://spam.co.uk/", "http://school.co.uk/", "http://10.0.0.1/", "http://99.0.0.1/", "http://shop.spam.co.uk/"]
    pages = spark.createDataFrame([(i, u, "") for i, u in enumerate(urls)], "page_id long, url string, html string")
    found = {r.host: r.verdict for r in urlfilter.judge(pages, {"spam.co.uk/": "block", "10.0.0.1/": "block"}).collect()}
    assert found == {"spam.co.uk": "block", "shop.spam.co.uk": "block", "school.co.uk": "allow", "10.0.0.1": "block", "99.0.0.1": "allow"}


def test_trust_settles_and_reaches_far_hosts(spark):
    chain = [(f"h{i}", f"h{i + 1}", 1) for i in range(30)] + [("h3", "h1", 2), ("h5", "h9", 1)]
    edges = spark.createDataFrame(chain, "src string, dst string, links long")
    seeds = spark.createDataFrame([("h0", 3, 0), ("h30", 0, 1)], "host string, good long, bad long")
    found = {r.host: (r.trust, r.distrust) for r in urlfilter.propagate(edges, seeds).collect()}
    links = np.zeros((31, 31))
    for a, b, n in chain:
        links[int(a[1:]), int(b[1:])] = n
    for k, (table, seed) in enumerate([(links, (0, 0.75)), (links.T, (30, 0.25))]):
        share = table / np.maximum(table.sum(1, keepdims=True), 1)
        start = np.zeros(31)
        start[seed[0]] = seed[1] * (1 - urlfilter.DAMPING)
        settled = np.linalg.solve(np.eye(31) - urlfilter.DAMPING * share.T, start)
        assert [found[f"h{i}"][k] for i in range(31)] == pytest.approx(settled.tolist(), abs=1e-5)
        assert all(found[f"h{i}"][k] > 0 for i in range(31))
