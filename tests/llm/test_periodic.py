"""Periodic runs against a search that tries every period at every word."""

import random

from chartframe.llm.periodic import Tile, find_runs, pieces, run_report


def every_run(words):
    found = []
    for q in range(1, len(words) // 3 + 1):
        i = 0
        while i + q < len(words):
            end = i
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            phrase = words[i : i + q]
            if end + q - i >= max(24, 3 * q) and not any(q % d == 0 and phrase == phrase[:d] * (q // d) for d in range(1, q)):
                found.append((i, end + q - i, q))
            i = end + 1
    return sorted(found)


def without(words, runs):
    return " ".join(w for i, w in enumerate(words) if not any(s + q <= i < s + n for s, n, q in runs))


def repetitive(draw):
    """Made-up words, some of them repeated phrases."""
    words = []
    for _ in range(draw.randint(0, 5)):
        some = "ab" if draw.random() < 0.3 else "abcdefghijkl"
        phrase = [draw.choice(some) for _ in range(draw.randint(1, 20))]
        words += (phrase * 12)[: draw.randint(1, 150)] if draw.random() < 0.5 else phrase
    return words


def test_pieces_of_whole_texts():
    draw = random.Random(3)
    texts = [repetitive(draw) for _ in range(400)] + [["a"] * 500, []]
    got = pieces([Tile([w.encode() for w in t]) for t in texts])
    assert [sorted((a, b - a, q) for a, b, q in own if b - a >= 24) for own in got] == [every_run(t) for t in texts]


def test_runs_across_tiles(spark):
    draw = random.Random(5)
    phrase = [f"p{i}" for i in range(2500)]
    long = [f"w{draw.randint(0, 99999)}" for _ in range(6000)] + phrase * 4 + ["x", "y", "z"] * 9000 + ["end"]
    rows = [(1, " ".join(long)), (1, " ".join(long)), (None, " \n".join(long[5000:30000])), (2, None)]
    got = find_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    runs = [(6000, 10000, 2500), (16000, 27000, 3)]
    assert sorted((str(r.doc_id), r.n_words, [tuple(x) for x in r.runs]) for r in got) == [
        ("1", 43001, runs),
        ("1", 43001, runs),
        ("2", 0, []),
        ("None", 25000, [(1000, 10000, 2500), (11000, 14000, 3)]),
    ]
    assert {r.collapsed for r in got if r.doc_id == 1} == {" ".join([*long[:8500], "x", "y", "z", "end"])}


def test_odd_rows(spark, odd_docs, odd_rows, no_docs):
    docs = odd_docs.unionByName(spark.createDataFrame([(50, "a b " * 20, "s", "", 0, "", "")], odd_docs.schema))
    want = []
    for r in [*odd_rows, (50, "a b " * 20)]:
        words = (r[1] or "").encode().split()
        runs = every_run(words) if len(words) < 5000 else []
        want.append((r[0], len(words), runs, without([w.decode() for w in words], runs)))
    got = [(r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in find_runs(docs).collect()]
    assert sorted(map(str, got)) == sorted(map(str, want))
    assert find_runs(no_docs).collect() == []


def test_strongest_run(spark):
    words = ["a", "b", "c"] * 9 + ["x"] + ["d", "e", "f"] * 9 + ["y"] + ["g", "h"] * 12
    row = run_report(find_runs(spark.createDataFrame([(1, " ".join(words))], "doc_id long, text string"))).first()
    assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (3, 56, 24, 2, 12000)
    none = run_report(find_runs(spark.createDataFrame([(1, "one")], "doc_id long, text string"))).first()
    assert none[1:6] == (0, None, None, None, None) and none.runs_sha256.startswith("e3b0c442")
