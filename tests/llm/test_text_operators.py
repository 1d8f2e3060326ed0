"""Operators on single texts against plain Python versions."""

import itertools
import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from chartframe.llm import attention, imatch, licences, pieces, quality, rules, scoring
from chartframe.llm.common import words_of
from chartframe.llm.queries import piece_model
from tests.llm.conftest import prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def rows_by_text(df, *names):
    return sorted((tuple(r[n] for n in names) for r in df.collect()), key=repr)


def test_ids_equal_the_library_and_decode(odd_docs, odd_rows):
    library = SentencePieceProcessor(model_proto=piece_model())
    want = []
    for doc_id, text, *_ in odd_rows:
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        want.append((doc_id, np.array(ids, "<u4").tobytes(), library.decode(ids), 0))
    got = rows_by_text(pieces.encode_and_decode(odd_docs, piece_model()), "doc_id", "ids", "decoded", "corrected")
    assert got == sorted(((d, bytearray(i), t, c) for d, i, t, c in want), key=repr)


def test_both_agendas_merge_alike():
    words = pieces.vocabulary(piece_model())
    chunks = ["▁" + w for w in set(prose(5, 500).split()) | {"unbelievably", "aaaaaaaaaaaaaa", "thethethe", "x.y.z..."}]
    assert words.merged(chunks) == [words.merge_long(c) for c in chunks]


def test_unsupported_model_is_refused():
    with pytest.raises(Exception):
        pieces.MergeVocabulary(b"not a model")


def test_no_texts_no_ids(no_docs):
    assert pieces.encode_and_decode(no_docs, piece_model()).count() == 0


def test_rules_against_plain_python(spark, odd_docs, odd_rows):
    made = rules.apply_rules(odd_docs, spark.createDataFrame([], "bucket int, weight double"))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    want = []
    for doc_id, text, *_ in odd_rows:
        words = WORD.findall(text or "")
        windows = list(zip(words, words[1:], words[2:]))
        times = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        signs = sum(c in "#*$%&|<>" for c in text or "")
        figures = (len(words), sum(map(len, words)), signs, len(lines) - len(set(lines)), len(repeated))
        want.append((doc_id, *figures, failed, not failed))
    assert rows_by_text(made, "doc_id", *names) == sorted(want, key=repr)
    assert made.columns[: len(odd_docs.columns)] == odd_docs.columns


def test_likeness_tells_trusted_words_from_others(spark):
    good, bad = [prose(i, 200) for i in range(30)], [prose(i, 200).replace("w", "| q") for i in range(30)]
    docs = spark.createDataFrame(list(enumerate(good + bad)), "doc_id long, text string")
    weights = rules.likeness_weights(docs, docs.where("doc_id < 15"))
    alike = {r.doc_id for r in rules.apply_rules(docs, weights).where("likeness > -0.1").collect()}
    assert alike == set(range(30))
    assert {w.weight for w in rules.likeness_weights(docs, docs.where("false")).collect()} == {0.0}


def test_neighbouring_words_are_hashed_as_rows(spark):
    docs = spark.createDataFrame([("a b  a",), ("c",), ("",), (None,)], "text string")
    rows = docs.select(rules.neighbours(words_of(F.col("text"))))
    assert [tuple(r) for r in rows.collect()] == [("a", "b"), ("b", "a"), ("a", None), ("c", None)]
    one, two = zip(*rows.select(*rules.ngram_buckets()).collect())
    assert one[0] == one[2] and two[0] != two[1] and two[2:] == (None, None)


def test_every_trusted_text_counts(spark):
    late = F.xxhash64("doc_id") > int(0.8 * 2**63)  # a tenth, with the largest hashes
    docs = spark.range(60_000).toDF("doc_id").withColumn("text", F.when(late, "late").otherwise("early"))
    assert [w.weight for w in rules.likeness_weights(docs, docs).collect()] == [0.0, 0.0]


def test_many_trusted_words_do_not_hide_others(spark):
    good = [" ".join(f"g{part}x{i}" for i in range(1000)) for part in range(40)] * 30
    other = [" ".join(f"b{i}" for i in range(1000))] * 10
    docs = spark.createDataFrame(list(enumerate(good + other)), "doc_id long, text string")
    weights = rules.likeness_weights(docs, docs.where("doc_id < 1200"))
    made = rules.apply_rules(docs.where("doc_id >= 1200"), weights).collect()
    assert len(made) == 10 and all(r.likeness < -0.3 for r in made)


def test_classifier_orders_grades_on_texts_it_has_not_seen(spark):
    marks = {0: "vile", 1: "dull dull dull dull", 2: "fine"}  # made-up signal words for each grade
    rows = [(i, f"{prose(i, 60)} {marks[i % 3]}", i % 3) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, grade int")
    model = quality.fit_quality(docs, docs.where("doc_id < 200"))
    seen = quality.grade_texts(docs.where("doc_id >= 200"), model).toPandas()
    means = seen.groupby("grade").expected_grade.mean()
    assert means[0] < means[1] < means[2]
    assert (seen.selected == (seen.grade == 2)).mean() > 0.95


def test_classifier_without_labels_or_texts(odd_docs, no_docs):
    model = quality.fit_quality(odd_docs, no_docs.select("doc_id", F.lit(1).alias("grade")))
    made = quality.grade_texts(odd_docs, model)
    assert made.count() == odd_docs.count() and made.select("top_probability").distinct().count() == 1
    assert quality.grade_texts(no_docs, model).count() == 0


def test_scores_and_their_baseline(odd_docs, odd_rows):
    held = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(7)) == 2
    got = scoring.score_texts(odd_docs, piece_model(), held).collect()
    texts = [
        (d, d is not None and zlib.crc32(str(d).encode()) % 7 == 2, [*WORD.findall((t or "").translate(LOWER)), ""])
        for d, t, *_ in odd_rows
    ]
    seen = Counter(w for _, out, words in texts if not out for w in words)
    total = sum(seen.values())
    want = [
        (d, out, len(w), sum(seen[x] > 0 for x in w), total, round(sum(math.log10((seen[x] + 1) / (total + len(seen) + 1)) for x in w), 4))
        for d, out, w in texts
    ]
    assert sorted(((*r[:5], round(r[5], 4)) for r in got), key=repr) == sorted(want, key=repr)
    assert all(r.score < 0 for r in got)


def test_scoring_covers_each_token_once():
    from chartframe.llm.attention import windows

    sizes = np.array([1, 16, 17, 28, 29, 400, 5])
    first, length, scored = windows(sizes)
    places = np.concatenate([np.arange(f + s, f + n) for f, n, s in zip(first, length, scored)])
    assert sorted(places) == list(range(sizes.sum()))


def test_context_helps_on_held_out_texts(spark):
    topics = [[f"{t}{i}" for i in range(40)] for t in "abcd"]
    rows = [(i, " ".join(topics[i % 4][(i * k * k + k) % 40] for k in range(1, 400))) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(2)
    made = scoring.score_texts(docs, piece_model(), F.col("doc_id") >= 150).where("held_out").toPandas()
    assert made.score.sum() > made.base_score.sum()


def test_later_and_distant_subwords_count():
    counts, end = np.full(60, 100), 59
    starts, weights = attention.class_starts(counts), attention.first_weights(counts)
    draw = np.random.default_rng(1)
    texts = draw.integers(10, 50, (400, 60))
    texts[:, -3] = 50  # the same leading subword for all, then one of two, which decides the last
    texts[:, -2] = draw.integers(0, 2, 400)
    texts[:, -1] = 2 + texts[:, -2]

    def last(texts):
        return attention.log_probability(weights, starts, texts.ravel(), np.full(400, 60), end)[0].reshape(400, 60)[:, -1]

    other = texts.copy()
    other[:, 10] = 5
    assert (last(other) != last(texts)).mean() > 0.9
    state = {}
    for _ in range(10):
        attention.train(weights, starts, texts.ravel(), np.full(400, 60), end, 0.1, state)
    assert last(texts).mean() > -0.15  # one of two without the later subword would be -0.3


def test_words_that_may_follow_add_up_to_one():
    counts, border, end = np.array([50, 40, 30, 6, 4, 2]), 3, 2  # 0 and 1 begin words, 3 to 5 go on, 2 ends a text
    starts, weights = attention.class_starts(counts, border), attention.first_weights(counts, border)
    assert border in starts
    words = [(a, *more) for a in (0, 1) for n in range(6) for more in itertools.product((3, 4, 5), repeat=n)]
    total = 0
    for word in [*words, (end,)]:
        text = [(0, 4), (1,), word, *([(end,)] if word != (end,) else [])]
        begins = np.cumsum([0, *map(len, text[:-1])])
        logs = attention.word_log_probability(
            weights, starts, np.concatenate(text).astype(int), begins, np.array([len(text)]), end, border
        )
        total += 10 ** logs[2]
    assert 0.999 < total < 1.00001  # longer words have the small rest


def test_attention_equals_plain_loops():
    counts, end = np.arange(90, 30, -1), 59
    starts, weights = attention.class_starts(counts), attention.first_weights(counts)
    text = np.random.default_rng(2).integers(0, 60, 150)
    got = attention.log_probability(weights, starts, text, np.array([150]), end)[0]
    step = attention.WINDOW - attention.CONTEXT
    for i, wanted in enumerate(text):
        first = 0 if i < attention.WINDOW else (i - attention.CONTEXT) // step * step
        seen = [weights["piece"][text[j - 1] if j else end].astype(float) for j in range(first, i + 1)]
        query = seen[-1] @ weights["query"]
        pull = [math.exp(query @ (v @ weights["key"]) + weights["near"][len(seen) - 1 - j]) for j, v in enumerate(seen)]
        value = sum(p * (v @ weights["value"]) for p, v in zip(pull, seen)) / sum(pull)
        state = np.tanh(value + seen[-1] @ weights["own"])
        kind = max(k for k, s in enumerate(starts) if s <= wanted)
        kinds = np.exp(weights["kind"] @ state + weights["kind_bias"])
        own = np.exp(weights["out"] @ state + weights["out_bias"])
        share = kinds[kind] / kinds.sum() * own[wanted] / own[starts[kind] : starts[kind + 1]].sum()
        assert math.isclose(got[i], math.log10(share), abs_tol=1e-4)


def test_scores_beyond_the_range_of_powers():
    counts, end = np.arange(90, 30, -1), 59
    starts, weights = attention.class_starts(counts), attention.first_weights(counts)
    text = np.random.default_rng(3).integers(0, 60, 150)
    weights["kind_bias"] += 500  # the same for all, so no probability changes
    weights["out_bias"] -= 500
    weights["near"] += 500
    got = attention.log_probability(weights, starts, text, np.array([150]), end)[0]
    for name, more in (("kind_bias", 500), ("out_bias", -500), ("near", 500)):
        weights[name] -= more
    assert np.allclose(got, attention.log_probability(weights, starts, text, np.array([150]), end)[0], atol=1e-3)


def test_training_follows_the_loss():
    counts, end, sizes = np.arange(90, 30, -1), 59, np.array([150, 20])
    starts, weights = attention.class_starts(counts), attention.first_weights(counts)
    text, state = np.random.default_rng(4).integers(0, 60, 170) ** 2 // 60, {}
    attention.train({k: w.copy() for k, w in weights.items()}, starts, text, sizes, end, 0.1, state)

    def loss(name, at, more):
        moved = {k: w.copy() for k, w in weights.items()}
        moved[name][at] += more
        return -attention.log_probability(moved, starts, text, sizes, end)[0].mean() * math.log(10)

    for name in ("piece", *attention.HEADS, "near", "kind", "kind_bias"):
        for at in ((3, 5), (7, 2), (0, 0)):
            at = at[: weights[name].ndim]
            slope = (loss(name, at, 0.02) - loss(name, at, -0.02)) / 0.04
            assert math.isclose(math.sqrt(max(0, state[name][at] - 1e-8)), abs(slope), rel_tol=0.02, abs_tol=2e-4), (name, at)


def test_many_words_are_spelled_in_short_texts():
    class Library:
        def __init__(self, library):
            self.library, self.longest = library, 0

        def encode(self, text):
            self.longest = max(self.longest, len(text))
            return self.library.encode(text)

    words = [f"word{i}x".encode() for i in range(5000)]
    words[7::50] = [b""] * len(words[7::50])
    speller = scoring.Speller(piece_model())
    each = [speller.spell([w])[0].tolist() for w in words]
    speller.library = Library(speller.library)
    ids, first = speller.spell(words)
    assert [part.tolist() for part in np.split(ids, first[1:])] == each
    assert speller.library.longest < 1000  # the time for a word grows with the text around it


def test_no_texts_no_scores(no_docs):
    assert scoring.score_texts(no_docs, piece_model(), F.lit(False)).count() == 0


def test_licences(spark, no_docs):
    rows = [
        "Released under the MIT License. mit LICENSE again",
        "Some words\nLicensed under the Apache License, Version 2.0.",
        "This work is licensed under the GNU General Public License, version 3.",
        "Licensed under CC BY-NC 4.0.",
        "the license of mit is not one",
        None,
        "",
    ]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(rows)], "doc_id long, text string, labels string")
    got = {r.doc_id: r for r in licences.find_licences(docs).collect()}
    assert [got[i].base_labels for i in range(7)] == ["mit", "apache", "gpl", "", "", "", ""]
    assert [got[i].labels for i in range(4)] == ["mit,mit-licence", "apache,apache-2.0", "gpl,gpl-3.0", "cc-by-nc-4.0"]
    assert (got[0].n_words, got[0].n_base, got[0].first_word, got[0].last_word) == (8, 2, 3, 5)
    assert (got[5].n_words, got[5].n_base, got[5].first_word, got[5].score) == (0, 0, None, 0.0)
    assert licences.find_licences(no_docs).count() == 0


def test_fingerprints_and_the_next_text(odd_docs, odd_rows, no_docs):
    terms = imatch.lexicon(odd_docs)
    mark = {"mark": imatch.fingerprint(F.col("text"), terms)}
    made = imatch.with_next(odd_docs, mark, per_range=4).collect()
    assert len(made) == len(odd_rows)
    assert Counter(r.next_text for r in made) == Counter(r.text for r in made)  # every row follows one other
    after = {r.doc_id: r.next_text for r in made}
    assert after[15] == odd_rows[14][1] and after[21] == odd_rows[20][1]
    assert Counter(map(str, (r.next_mark for r in made))) == Counter(map(str, (r.mark for r in made)))
    marks = {}
    for r in made:
        assert marks.setdefault(r.text, r.mark) == r.mark
    assert imatch.with_next(no_docs, mark).count() == 0
