"""Packing tokenised documents into training sequences of balanced cost.

The cost of a sequence has a part that grows with its tokens and a part that grows with
the square of each document's tokens (attention stays within a document).  Sequences
of one length can differ a lot in cost, and a training step waits for the dearest.  So
the documents are dealt in descending order, each to the cheapest sequence that has
room for it.
"""

from __future__ import annotations

import functools
import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# How byte-level vocabularies split a text before merging bytes.
SPLIT = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
END_OF_DOCUMENT = 0
# Cost of a document of n tokens in a sequence: LINEAR * n + QUADRATIC * n * n.
LINEAR, QUADRATIC = 1.0, 1 / 4096
# Tokens that a task holds before it packs them.
BUFFER_TOKENS = 4_000_000
# Words whose ids a worker remembers; the frequent ones come first.
_REMEMBERED = 600_000
_SPACES = re.compile(r"\s ")


def _byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary file.

    Printable bytes stand for themselves, the others for characters from 256 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Encoder:
    """Token ids of a byte-level vocabulary file, as little-endian unsigned 32-bit integers."""

    def __init__(self, tokenizer_file: str) -> None:
        import tiktoken

        with open(tokenizer_file, encoding="utf-8") as f:
            saved = json.load(f)
        byte = _byte_alphabet()
        special = {t["content"]: t["id"] for t in saved.get("added_tokens", [])}
        ranks = {
            bytes(byte[c] for c in token): i
            for token, i in saved["model"]["vocab"].items()
            if token not in special
        }
        self._special = tuple(special)
        self._bpe = tiktoken.Encoding("file", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self._bytes = np.zeros(self._bpe.n_vocab, dtype=np.int64)
        self._bytes[list(ranks.values())] = [len(token) for token in ranks]
        self._seen: dict[str, bytes] = {}

    def _ids(self, text: str) -> np.ndarray:
        return self._bpe.encode_to_numpy(text, allowed_special="all").astype("<u4")

    def encode(self, text: str) -> bytes:
        """The ids of a whole text.

        No token spans the gap between a word and the space after it, so the ids of
        words met before are looked up and the new words are encoded together.  That
        does not hold where white space stands before a space or where a special
        token may stand; such texts are encoded in one piece.
        """
        if _SPACES.search(text) or text[:1] == " " or text[-1:] == " " or any(s in text for s in self._special):
            return self._ids(text).tobytes()
        seen = self._seen
        words = text.split(" ")
        found = [None, *map(seen.get, words[1:])]
        new = [i for i, ids in enumerate(found) if ids is None]
        spelled = [words[0], *(" " + words[i] for i in new[1:])]
        ids = self._ids("".join(spelled))
        ends = np.cumsum([len(w.encode()) for w in spelled])
        ends = 4 * np.searchsorted(np.cumsum(self._bytes[ids]), ends, side="right")
        raw, start = ids.tobytes(), 0
        for i, end in zip(new, ends.tolist(), strict=True):
            found[i] = raw[start:end]
            start = end
        if len(seen) < _REMEMBERED:
            seen.update((words[i], found[i]) for i in new[1:])
        return b"".join(found)


@functools.lru_cache(maxsize=2)
def load_encoder(tokenizer_file: str) -> Encoder:
    """One encoder for each file and worker, so that its known words serve all tasks."""
    return Encoder(tokenizer_file)


def _cost(n: np.ndarray | int) -> np.ndarray | float:
    return LINEAR * n + QUADRATIC * n * n


def pack_lengths(lengths: np.ndarray, size: int) -> list[tuple[int, int, int, int, int]]:
    """Pieces ``(document, start, length, sequence, offset)`` that hold every token once.

    A document longer than ``size`` fills sequences of its own; what is left of it
    takes part with the shorter ones.  There are as many sequences as the tokens
    need at least, so towards the end a document can find no room whole; it is cut
    where the cheapest sequences fill up.
    """
    pieces = []
    sequence = 0
    for d in np.flatnonzero(lengths >= size):
        for start in range(0, int(lengths[d]) - size + 1, size):
            pieces.append((int(d), start, size, sequence, 0))
            sequence += 1
    left = lengths % size
    room = np.full(-(-int(left.sum()) // size), size, dtype=np.int64)
    cost = np.zeros(len(room))
    for d in np.argsort(-left, kind="stable"):
        start, rest = int(lengths[d] - left[d]), int(left[d])
        while rest:
            fits = room >= rest
            fits = fits if fits.any() else room > 0
            s = int(np.where(fits, cost, np.inf).argmin())
            take = min(rest, int(room[s]))
            pieces.append((int(d), start, take, sequence + s, size - int(room[s])))
            room[s] -= take
            cost[s] += _cost(take)
            start, rest = start + take, rest - take
    return pieces


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    size: int = 1024,
    buffer_tokens: int = BUFFER_TOKENS,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenise the documents and deal them into sequences of at most ``size`` tokens.

    One row per piece: ``doc_id``, ``start`` (tokens of the document before the
    piece), ``length``, ``ids`` (binary, little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset`` (tokens of the sequence before the piece).  Each
    document ends with END_OF_DOCUMENT; a null or empty text is that token alone.
    Repeated rows are packed as documents of their own, and other columns of
    ``docs`` are not read.

    A task packs what it reads, so nothing is shuffled.  It leaves less than one
    sequence's room unused for every ``buffer_tokens`` it packs.
    """
    narrow = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    names = ("start", "length", "ids", "doc_tokens", "sequence_id", "offset")
    fields = [T.StructField(n, T.BinaryType() if n == "ids" else T.LongType()) for n in names]
    end = np.array([END_OF_DOCUMENT], dtype="<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(tokenizer_file)
        next_sequence = TaskContext.get().partitionId() << 36
        held: list[tuple[pa.Scalar, bytes]] = []
        tokens = 0

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal next_sequence, held, tokens
            lengths = np.array([len(ids) // 4 for _, ids in held], dtype=np.int64)
            pieces = pack_lengths(lengths, size)
            for at in range(0, len(pieces), 4096):
                d, start, length, sequence, offset = map(list, zip(*pieces[at : at + 4096], strict=True))
                columns = [
                    pa.array([held[i][0] for i in d], batch.schema.field(0).type),
                    pa.array(start, pa.int64()),
                    pa.array(length, pa.int64()),
                    pa.array([held[i][1][4 * s : 4 * (s + n)] for i, s, n in zip(d, start, length, strict=True)], pa.binary()),
                    pa.array(lengths[d]),
                    pa.array([next_sequence + s for s in sequence], pa.int64()),
                    pa.array(offset, pa.int64()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", *names])
            next_sequence += max((p[3] for p in pieces), default=-1) + 1
            held, tokens = [], 0

        for batch in batches:
            for own, words in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = encoder.encode(words.as_py() or "") + end
                held.append((own, ids))
                tokens += len(ids) // 4
                if tokens >= buffer_tokens:
                    yield from packed()
        if held:
            yield from packed()

    return narrow.mapInArrow(pack, T.StructType([narrow.schema["doc_id"], *fields]))
