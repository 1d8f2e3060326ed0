"""Operators over whole tables against brute force."""

import random
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from chartframe.llm import hamming, mixing, simhash, urls, warc
from chartframe.llm.components import connected_components


def grouped(links, nodes):
    """Smallest reachable node of every node, by repeated relabelling."""
    root = {n: n for n in nodes}
    moved = True
    while moved:
        moved = False
        for a, b in links:
            low = min(root[a], root[b])
            moved |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_fingerprint_bits():
    text = "The Cat sat on the mat the cat sat"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(len(words) - 2)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text.encode()) == want
    assert simhash.fingerprint(b"One Two") == xxhash.xxh64_intdigest("one two", 42)
    assert simhash.fingerprint(None) == simhash.fingerprint(b" \n") == 0


@pytest.mark.parametrize("distance", [0, 1, 3, 5])
def test_all_links_within_distance(spark, distance):
    draw = random.Random(distance)
    some = [draw.getrandbits(64) for _ in range(60)] + [0, (1 << 64) - 1]
    near = [x ^ sum(1 << b for b in draw.sample(range(64), draw.randint(0, 7))) for x in some for _ in range(6)]
    values = sorted({v - (1 << 64) if v >> 63 else v for v in some + near})
    got = {tuple(r) for r in hamming.hamming_links(spark.createDataFrame([(v,) for v in values], "fp long"), distance).collect()}
    bits = np.array(values, np.int64).view(np.uint64)
    want = {(a, b) for i, a in enumerate(values) for j, b in enumerate(values) if a < b and int(bits[i] ^ bits[j]).bit_count() <= distance}
    assert got == want


def test_allocated_distances_add_up():
    assert hamming.allocate([[1, 9, 99], [5, 6, 7], [2, 50, 90]], 1) == (8, [0, 2, -1])


def test_components(spark):
    draw = random.Random(4)
    links = [(i, i + 1) for i in range(40)] + [(draw.randint(50, 120), draw.randint(50, 120)) for _ in range(45)]
    links += [(200, x) for x in range(201, 260)] + [(300, 300)]
    nodes = {x for pair in links if pair[0] != pair[1] for x in pair}
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == grouped([p for p in links if p[0] != p[1]], nodes)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_duplicate_groups(odd_docs, odd_rows, no_docs):
    got = simhash.near_duplicates(odd_docs).collect()
    prints = [simhash.fingerprint((r[1] or "").encode()) for r in odd_rows]
    links = [(i, j) for i in range(len(prints)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 3]
    root, members = grouped(links, range(len(prints))), defaultdict(list)
    for i, row in enumerate(odd_rows):
        members[root[i]] += [row[0]] * (row[0] is not None)
    want = [(r[0], f"{p:016x}", min(members[root[i]], default=None)) for i, (r, p) in enumerate(zip(odd_rows, prints))]
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)
    kept = simhash.drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns and kept.count() == len(set(root.values()))
    assert simhash.near_duplicates(no_docs).count() == 0


def test_mix_meets_targets(spark, no_docs):
    draw = random.Random(1)
    counts = {"a": 400, "b": 3000, "c": 900, None: 500}  # b holds most documents
    rows = [(s, draw.randint(0, 90)) for s, n in counts.items() for _ in range(n)]
    docs = spark.createDataFrame([(i, s, w, "x") for i, (s, w) in enumerate(rows)], "doc_id long, source string, words int, target string")
    made = mixing.mix_sources(docs, F.col("words"))
    got = made.toPandas()
    assert sorted(map(tuple, mixing.mix_sources(docs.repartition(5), F.col("words")).select("doc_id", "taken").collect())) == sorted(
        zip(got.doc_id, got.taken)
    )
    total = sum(w for _, w in rows)
    sizes = [sum(w for s, w in rows if s == name) for name in counts]
    targets, weights, free = [0.0] * 4, [5, 2, 1, 5], {0, 1, 2, 3}
    while True:  # share what is left until no target is above three times its source
        left = total - sum(3 * sizes[i] for i in range(4) if i not in free)
        over = {i for i in free if left * weights[i] / sum(weights[j] for j in free) > 3 * sizes[i]}
        if not over:
            break
        free -= over
    for i in range(4):
        targets[i] = left * weights[i] / sum(weights[j] for j in free) if i in free else 3 * sizes[i]
    for i, name in enumerate(counts):
        own = got[got.source.isna()] if name is None else got[got.source == name]
        assert own.source_size.iloc[0] == sizes[i] and own.target.iloc[0] == pytest.approx(targets[i])
        assert abs(own.taken.sum() - targets[i]) <= 200
    assert (got.taken <= 3 * got["size"]).all()
    assert mixing.mix_sources(no_docs, F.length("text")).count() == 0


def test_mix_of_odd_rows(odd_docs):
    made = mixing.mix_sources(odd_docs, F.length("text")).collect()
    assert len(made) == odd_docs.count() and all(r.taken <= 3 * r["size"] for r in made)


def test_cascade_is_exact_in_its_universe(spark):
    keys = [(f"k{i}", i % 3 == 0) for i in range(4000)]
    universe = spark.createDataFrame(keys, "key string, listed boolean")
    levels = urls.build_cascade(universe)
    assert len(levels) > 1
    assert universe.where(urls.is_listed(F.col("key"), levels) != F.col("listed")).count() == 0
    assert urls.build_cascade(universe.where("false")) == []


def test_url_rules(spark):
    rules = {"com/": "allow", "bad.com/x/": "block", "net/es/": "block"}
    pages = ["http://A.bad.com/x/1?q", "http://bad.com/y", "https://n.net/es/#f", "http://spam.org/", "http://ok.org/?x=://", "http://com", "no url", None, ""]
    docs = spark.createDataFrame([(i, u, "h") for i, u in enumerate(pages)], "page_id long, url string, host string")
    blocked = spark.createDataFrame([("spam.org",), (None,)], "host string")
    got = [tuple(r)[:1] + tuple(r)[2:] for r in urls.filter_urls(docs, rules, blocked).orderBy("page_id").collect()]
    assert got == [
        (0, "a.bad.com", "/x/1", "bad.com/x/", "block"),
        (1, "bad.com", "/y", "com/", "allow"),
        (2, "n.net", "/es/", "net/es/", "block"),
        (3, "spam.org", "/", None, "block"),
        (4, "ok.org", "/", None, "allow"),
        (5, "com", "", None, "allow"),
        (6, "", "", None, "allow"),
        (7, "", "", None, "allow"),
        (8, "", "", None, "allow"),
    ]


def test_archives_round_trip(spark, scratch):
    rows = [(5, "http://a/ü", "<p>é</p>"), (3, None, "<p>é</p>"), (9, "u", None), (8, "u", ""), (7, "x\ny", "\r\n\r\nWARC/1.1\r\n"), (3, None, "<p>é</p>"), (None, "n", "z" * 100_000)]
    pages = spark.createDataFrame([(*r, "d") for r in rows], "page_id long, url string, html string, digest string")
    warc.write_pages(pages, f"{scratch}/out")
    got = warc.read_archives(spark, f"{scratch}/out")
    kinds = sorted(((r.record_id, r.record_type, r.refers_to, r.payload_bytes) for r in got.collect()), key=str)
    assert kinds == sorted(
        [
            ("5", "revisit", "3", 9),
            ("3", "response", None, 9),
            ("3", "revisit", "3", 9),
            ("9", "revisit", "8", 0),
            ("8", "response", None, 0),
            ("7", "response", None, 14),
            ("none", "response", None, 100_000),
        ],
        key=str,
    )
    full = {r.record_id: bytes(r.payload).decode() for r in got.where("record_type = 'response'").collect()}
    assert full == {"3": "<p>é</p>", "8": "", "7": "\r\n\r\nWARC/1.1\r\n", "none": "z" * 100_000}
    assert got.where("record_type = 'revisit' and refers_to = '3'").count() == 2
    assert warc.read_archives(spark, f"{scratch}/out", payload=False).where("payload is not null").count() == 0
    warc.write_pages(pages.where("false"), f"{scratch}/none")
    assert warc.read_archives(spark, f"{scratch}/none").count() == 0
