"""Token counts against the tokenizers library, which encodes every prefix anew."""

import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chartframe.llm.queries import byte_tokenizer, counted_documents
from chartframe.llm.token_counts import PrefixCounts, count_tokens, longest_prefix, tokens_before

PARTS = ["  ", " ", "\n", "\t", "'ll", "'re", "'", "l", "the", "ing", "é", "漢", "😀", "1", "²", "!", "=====", "<|endoftext|>", "<|endo", "\x1c", "aaaa"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def lengths(library, texts):
    return [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]


def test_every_prefix(library):
    draw, counts = random.Random(1), PrefixCounts(byte_tokenizer())
    for _ in range(300):
        text = "".join(draw.choice(PARTS) for _ in range(draw.randint(0, 14)))
        assert counts.prefixes(text).tolist() == lengths(library, [text[:i] for i in range(len(text) + 1)])


def test_odd_rows(spark, odd_docs, odd_rows, no_docs, library):
    made = count_tokens(odd_docs, byte_tokenizer(), 50, with_prefixes=True)
    fitting = longest_prefix(F.col("prefix_tokens"), 50).alias("again")
    got = made.select("*", fitting, tokens_before(F.col("prefix_tokens"), F.col("fitting_chars").cast("int")).alias("cut")).collect()
    texts = [r[1] or "" for r in odd_rows]
    want = [(r[0], len(t.encode()), n, n > 50) for r, t, n in zip(odd_rows, texts, lengths(library, texts))]
    assert sorted(map(str, (tuple(r)[:4] for r in got))) == sorted(map(str, want))
    assert all(r.again == r.fitting_chars and r.cut <= 50 for r in got)
    assert count_tokens(no_docs, byte_tokenizer(), 50).collect() == []


def test_all_documents(spark, small_dir, library):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    want = dict(zip(texts, lengths(library, list(texts.values()))))
    got = {r.doc_id: r for r in counted_documents(spark, small_dir).collect()}
    assert {i: r.n_tokens for i, r in got.items()} == want
    cut = {i: texts[i][: r.fitting_chars] for i, r in got.items() if r.over_limit}
    assert cut and max(lengths(library, list(cut.values()))) <= 1024
