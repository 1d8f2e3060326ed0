"""SentencePiece encoding with a merge-type vocabulary, and decoding, in Arrow batches."""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType
from sentencepiece import SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as model_format

from chartframe.llm.common import slices, text_bytes

#: Chunks whose ids a task remembers before it starts afresh; about 200 bytes each.
REMEMBERED = 500_000
#: Longer chunks are merged one by one, since a step for all chunks at once would look at each symbol again.
SHORT = 100
SPACE = "▁"
NONE = np.int64(1) << 62


class MergeVocabulary(dict):
    """Ids of text chunks as little-endian 32-bit numbers, by the merge rules of a vocabulary.

    No piece reaches across a space or a line end, so a text is cut there and
    its chunks are encoded on their own and remembered. The ids of every new
    chunk are compared with those of the sentencepiece library; ``corrected``
    counts chunks where they differed, which take the library's.
    """

    def __init__(self, model: bytes) -> None:
        spec = model_format.ModelProto.FromString(model)
        kind, rules = model_format.ModelProto.SentencePiece, spec.normalizer_spec
        pieces = {p.piece: i for i, p in enumerate(spec.pieces) if p.type == kind.NORMAL}
        if (
            spec.trainer_spec.model_type != model_format.TrainerSpec.BPE
            or spec.trainer_spec.treat_whitespace_as_suffix
            or not spec.trainer_spec.byte_fallback
            or rules.precompiled_charsmap
            or rules.remove_extra_whitespaces
            or not (rules.add_dummy_prefix and rules.escape_whitespaces)
            or any(p.type in (kind.USER_DEFINED, kind.UNUSED) for p in spec.pieces)
            or any(re.search(f"[^{SPACE}]{SPACE}|\n.|.\n", p) for p in pieces)
        ):
            raise ValueError("only merge-type models with byte fallback, unchanged text and pieces within words work")
        self.library = SentencePieceProcessor(model_proto=model)
        self.begin, self.end = self.library.bos_id(), self.library.eos_id()
        self.size, self.corrected = len(spec.pieces), 0
        self.ids = pieces
        self.bytes = [self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        order = {s: r for r, s in enumerate(sorted({-spec.pieces[i].score for i in pieces.values()}))}
        self.rank = np.zeros(self.size, np.int64)
        for i in pieces.values():
            self.rank[i] = order[-spec.pieces[i].score]
        self.symbols = np.full(0x110000, -1, np.int32)
        self.symbols[:128] = self.bytes[:128]
        for piece, i in pieces.items():
            if len(piece) == 1:
                self.symbols[ord(piece)] = i
        joins = sorted(
            (pieces[p[:k]] * self.size + pieces[p[k:]], i)
            for p, i in pieces.items()
            for k in range(1, len(p))
            if p[:k] in pieces and p[k:] in pieces
        )
        self.pairs, self.joined = np.array(joins, np.int64).T.copy()

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        """The ids of each text, without begin and end."""
        keys = [cut(t) for t in texts]
        if len(self) > REMEMBERED:
            self.clear()
        found = [list(map(self.get, own)) for own in keys]
        lacking = [i for i, ids in enumerate(found) if None in ids]
        self.learn(list({k for i in lacking for k, ids in zip(keys[i], found[i]) if ids is None}))
        for i in lacking:
            found[i] = [self[k] if ids is None else ids for k, ids in zip(keys[i], found[i])]
        return [b"".join(ids) for ids in found]

    def learn(self, keys: list[str]) -> None:
        """Work out and remember the ids of new chunks."""
        chunks = [k if k[:1] == "\n" else SPACE + k for k in keys]
        known = self.library.encode(keys, num_threads=1)
        for key, chunk, own, ids in zip(keys, chunks, self.merged(chunks), known):
            ids = ids[1:] if chunk[0] == "\n" else ids or [self.ids[SPACE]]
            self[key] = packed = array("I", ids).tobytes()
            self.corrected += own != packed

    def merged(self, chunks: list[str]) -> list[bytes]:
        """Join neighbouring symbols of each chunk, the best-scored pair first and the leftmost among equals.

        The agenda holds a number for every pair: the rank of the piece that it
        makes, then its place. Each step takes every chunk's smallest number.
        """
        sizes = np.fromiter(map(len, chunks), np.int64, len(chunks))
        symbols = self.symbols[np.frombuffer("".join(chunks).encode("utf-32-le", "surrogatepass"), "<u4")]
        whole = np.repeat(np.arange(len(chunks)), sizes)
        alone = sizes > SHORT
        alone[whole[symbols < 0]] = True
        out = {int(i): self.merge_long(chunks[i]) for i in np.flatnonzero(alone)}
        live = ~alone[whole]
        symbols, owner, place = symbols[live].astype(np.int64), whole[live], np.flatnonzero(live)
        done: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        agenda = self.scored(symbols[:-1], symbols[1:], owner[:-1] == owner[1:], place[:-1])
        while len(symbols):
            first = np.flatnonzero(np.diff(owner, prepend=-1))
            best = np.minimum.reduceat(np.append(agenda, NONE), first)
            ended = np.repeat(best == NONE, np.diff(first, append=len(owner)))
            done.append((place[ended], owner[ended], symbols[ended]))
            at = np.searchsorted(place, best[best < NONE] & 0xFFFFFFFF)
            pair = symbols[at] * self.size + symbols[at + 1]
            symbols[at] = self.joined[np.searchsorted(self.pairs, pair)]
            keep = ~ended
            keep[at + 1] = False
            moved = np.zeros(len(symbols), bool)
            moved[at] = True
            symbols, owner, place, moved = symbols[keep], owner[keep], place[keep], moved[keep]
            agenda = np.append(agenda, NONE)[keep][:-1]
            new = np.flatnonzero(moved[:-1] | moved[1:])
            agenda[new] = self.scored(symbols[new], symbols[new + 1], owner[new] == owner[new + 1], place[new])
        place, owner, symbols = map(np.concatenate, zip(*done)) if done else (np.zeros(0, np.int64),) * 3
        order = np.argsort(place)
        ends = np.cumsum(np.bincount(owner, minlength=len(chunks))) * 4
        ids, start = symbols[order].astype("<u4").tobytes(), 0
        for i, end in enumerate(ends.tolist()):
            out.setdefault(i, ids[start:end])
            start = end
        return [out[i] for i in range(len(chunks))]

    def scored(self, left: np.ndarray, right: np.ndarray, together: np.ndarray, place: np.ndarray) -> np.ndarray:
        """The agenda's numbers of symbol pairs; pairs that make no piece come last."""
        wanted = left * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(together & (self.pairs[at] == wanted), self.rank[self.joined[at]] << 32 | place, NONE)

    def merge_long(self, chunk: str) -> bytes:
        """The same for one chunk of any length and any characters, with the agenda as a heap."""
        symbols = list(chunk)
        after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))

        def entry(left: int, right: int) -> list[tuple[int, int, int, str]]:
            pair = symbols[left] + symbols[right]
            return [(int(self.rank[self.ids[pair]]), left, right, pair)] if pair in self.ids else []

        agenda = [e for i in range(len(symbols) - 1) for e in entry(i, i + 1)]
        heapify(agenda)
        while agenda:
            _, left, right, pair = heappop(agenda)
            if after[left] != right or symbols[left] + symbols[right] != pair:
                continue
            symbols[left], symbols[right], after[left] = pair, "", after[right]
            if after[left] < len(symbols):
                before[after[left]] = left
            for i, j in ((left, after[left]), (before[left], left)):
                if i >= 0 and j < len(symbols):
                    for e in entry(i, j):
                        heappush(agenda, e)
        ids = ([self.ids[s]] if s in self.ids else [self.bytes[b] for b in s.encode()] for s in symbols if s)
        return np.array([i for own in ids for i in own], "<u4").tobytes()


def cut(text: str) -> list[str]:
    """A text's chunks: each stands for itself after a space, or as it is if it starts with a line end."""
    if not text:
        return []
    keys = text.replace("\n", " \n").split(" ")
    if "" in keys or SPACE in text:  # runs of spaces belong to the chunk after them
        found = re.findall(f"{SPACE}+[^{SPACE}\n]*|\n[^{SPACE}\n]*", SPACE + text.replace(" ", SPACE))
        return [k.removeprefix(SPACE) for k in found]
    return keys


@lru_cache(1)
def vocabulary(model: bytes) -> MergeVocabulary:
    """A worker's vocabulary, kept from task to task."""
    return MergeVocabulary(model)


def encode_and_decode(
    docs: DataFrame, model: bytes, id_column: str = "doc_id", text_column: str = "text", keep: Iterable[str] = ()
) -> DataFrame:
    """Encode every text with begin and end ids, and decode the ids again.

    ``model`` holds the bytes of a merge-type sentencepiece model. Returns one
    row per input row: the id and the columns named in ``keep``, ``ids``
    (binary: little-endian 32-bit numbers, as training loaders map them),
    ``decoded`` and ``corrected``, the number of new chunks in the row's batch
    for which the library's ids had to be taken. A null text counts as empty
    and gives just begin and end.
    """
    kept = [docs.schema[c] for c in (id_column, *keep)]
    rows = docs.select(*[F.col(f"`{f.name}`").alias(f"c{i}") for i, f in enumerate(kept)], F.col(text_column).alias("t"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(model)
        begin, end = (array("I", [i]).tobytes() for i in (words.begin, words.end))
        for batch in batches:
            for part in slices(batch, "t"):
                before = words.corrected
                packed = words.encode([t.decode("utf-8", "replace") for t in text_bytes(part.column("t"))])
                ids = [begin + p + end for p in packed]
                decoded = words.library.decode([array("I", p).tolist() for p in ids], num_threads=1)
                yield pa.RecordBatch.from_arrays(
                    [
                        *part.columns[:-1],
                        pa.array(ids, pa.binary()),
                        pa.array(decoded, pa.string()),
                        pa.array([words.corrected - before] * len(ids), pa.int64()),
                    ],
                    names=[f"c{i}" for i in range(len(kept) + 3)],
                )

    schema = StructType(
        [
            *[StructField(f.name, f.dataType) for f in kept],
            StructField("ids", BinaryType()),
            StructField("decoded", StringType()),
            StructField("corrected", LongType()),
        ]
    )
    return rows.mapInArrow(run, schema)
