"""Near-duplicate documents by SimHash fingerprints of word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from chartframe.llm.common import durable, slices, text_bytes
from chartframe.llm.components import connected_components
from chartframe.llm.hamming import hamming_links

SEED = 42


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """The 64-bit SimHash of a text's lower-cased word shingles.

    A-Z are lower-cased, words are runs without ASCII white space, and every
    shingle counts as often as it occurs. A text with fewer words than a
    shingle is one shingle; one without words has fingerprint zero. A bit is
    set if more than half of the shingle hashes have it.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    n = min(shingle, len(words))
    last = ends[n - 1 :].tolist()
    first = [0, *(ends[: len(last) - 1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(first, last)], np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = 3) -> DataFrame:
    """(id, fp) per row; see :func:`fingerprint`."""
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t, shingle) for part in slices(batch, "text") for t in text_bytes(part.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(np.array(found, np.uint64).view(np.int64))], names=["id", "fp"]
            )

    return rows.mapInArrow(run, StructType([rows.schema["id"], StructField("fp", LongType())]))


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = 3, distance: int = 3
) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``distance`` bits.

    Returns one row per input row: the id, ``fingerprint`` (16 hexadecimal
    digits) and ``component_id``, the smallest id that links lead to, itself
    included. Null texts count as empty; texts without words have fingerprint
    zero and are linked like any other. Null ids are never the smallest; a
    group that has no other id gets null. Other columns are ignored.
    """
    own = durable(fingerprints(docs, id_column, text_column, shingle))
    nodes = durable(own.groupBy("fp").agg(F.min("id").alias("least")))
    roots = connected_components(hamming_links(nodes.select("fp"), distance))
    grouped = nodes.join(roots, F.col("fp") == F.col("node"), "left").select(
        "fp", "least", F.coalesce("root", "fp").alias("root")
    )
    names = grouped.groupBy("root").agg(F.min("least").alias("component_id"))
    named = grouped.join(names, "root").select("fp", "component_id")
    return own.join(named, "fp").select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, text_column: str = "text", shingle: int = 3, distance: int = 3) -> DataFrame:
    """Keep one document of every group of near-duplicates, with all its columns.

    Rows are told apart by a hash of all their columns, so repeated or missing
    ids lose nothing, and of equal rows one stays.
    """
    key = "_row_key"
    keyed = docs.withColumn(key, F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns]))
    kept = near_duplicates(keyed, key, text_column, shingle, distance).where(F.col(key) == F.col("component_id"))
    return keyed.join(kept.select(key).distinct(), key, "left_semi").dropDuplicates([key]).select(docs.columns)
