"""Byte-level BPE: texts to token ids with their places, and ids back to bytes.

A byte-level vocabulary spells every byte as one character, so that a library that
merges characters can merge any bytes.  A rank file lists the merged byte strings in
the order in which they were learned; the two halves that each was merged from
follow from the ranks before it.
"""

from __future__ import annotations

import base64
import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logtally.llm.common import sliced, whole_text

# How this kind of vocabulary splits a text before it merges bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Bytes of text that are encoded at once, apart from a longer text.
_SLICE = 4 << 20
# Distinct pieces of text whose ids a worker remembers before it starts anew.
_REMEMBERED = 300_000
# New pieces that are encoded as one text.
_TOGETHER = 4096


def byte_characters() -> list[str]:
    """The character that stands for each byte: printable ones for themselves, the others from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


def read_ranks(ranks_file: str) -> dict[bytes, int]:
    """Token bytes and their ids from lines of base64 text and a number."""
    with open(ranks_file, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


def merged_from(token: bytes, ranks: dict[bytes, int]) -> tuple[bytes, bytes] | None:
    """The two tokens whose merge gives ``token``, or None if merging never leads there."""
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        rank, i = min((ranks.get(a + b, len(ranks)), i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
        if rank == len(ranks):
            return None
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return tuple(parts) if len(parts) == 2 else None


def spelled_vocabulary(ranks: dict[bytes, int]) -> dict[str, int]:
    """The vocabulary with a character for each byte."""
    character = byte_characters()
    return {"".join(character[b] for b in token): i for token, i in ranks.items()}


class Encoder:
    """Texts to ids by one rank file."""

    def __init__(self, ranks_file: str, split: str = SPLIT) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task on each core
        from tokenizers import Regex, Tokenizer, models, pre_tokenizers

        ranks = read_ranks(ranks_file)
        vocabulary = spelled_vocabulary(ranks)
        spelled = dict(zip(ranks, vocabulary, strict=True))
        halves = (merged_from(token, ranks) for token in sorted(ranks, key=ranks.get))
        merges = [(spelled[h[0]], spelled[h[1]]) for h in halves if h]
        self._bpe = Tokenizer(models.BPE(vocabulary, merges, ignore_merges=True))
        self._bpe.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.Split(Regex(split), "removed", invert=True),
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
        ])
        self._lengths = np.zeros(max(ranks.values()) + 1, dtype=np.int32)
        self._lengths[list(ranks.values())] = [len(token) for token in ranks]
        self._forget()

    def _learn(self, pieces: list[str]) -> None:
        """Encode pieces of text that are new and keep their ids, one after the other.

        Those that begin with a space before a word are encoded as one text, since no
        token spans such a place, and its ids are told apart by their bytes.
        """
        led = [p for p in pieces if p[:1] == " " and not p[1:2].isspace()]
        others = [p for p in pieces if not (p[:1] == " " and not p[1:2].isspace())]
        found, ends = [self._ids], [self._ends]
        kept = len(self._ids)
        for at in range(0, len(led), _TOGETHER):
            some = led[at : at + _TOGETHER]
            ids = np.array(self._bpe.encode("".join(some), add_special_tokens=False).ids, dtype=np.int32)
            edges = np.cumsum([len(p.encode()) for p in some])
            ends.append(kept + np.searchsorted(np.cumsum(self._lengths[ids]), edges, side="right").astype(np.int32))
            found.append(ids)
            kept += len(ids)
        for e in self._bpe.encode_batch(others, add_special_tokens=False):
            found.append(np.array(e.ids, dtype=np.int32))
            kept += len(found[-1])
            ends.append(np.array([kept], dtype=np.int32))
        self._place.update(zip(led + others, range(len(self._ends), len(self._ends) + len(pieces)), strict=True))
        self._ids, self._ends = np.concatenate(found), np.concatenate(ends)

    def _forget(self) -> None:
        self._place: dict[str, int] = {}
        self._ids = self._ends = np.zeros(0, dtype=np.int32)

    def encode(self, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        """For each text its ids, and for each id the character in which its bytes start.

        A space before anything but white space begins a new match of the split
        pattern, whatever stands before it.  So the texts are cut there, and each
        distinct piece is encoded once.
        """
        texts = texts.cast(pa.large_binary())
        at = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
        raw = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[at[0] : at[-1]]
        at = at - at[0]
        # White space beyond ASCII starts with one of four bytes; before those no cut is made.
        blank = np.zeros(256, dtype=bool)
        blank[[*range(9, 14), 32, 0xC2, 0xE1, 0xE2, 0xE3]] = True
        bounds = np.sort(np.concatenate([np.flatnonzero((raw[:-1] == 32) & ~blank[raw[1:]]), at]), kind="stable")
        bounds = bounds[np.diff(bounds, prepend=-1) > 0]
        pieces = pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(raw))
        pieces = pieces.dictionary_encode()
        distinct = pieces.dictionary.to_pylist()
        if len(self._place) > _REMEMBERED:
            self._forget()
        self._learn([p for p in distinct if p not in self._place])
        which = np.array([self._place[p] for p in distinct], dtype=np.int32)[pieces.indices.to_numpy()]
        n = np.diff(self._ends, prepend=np.int32(0))[which]
        ends = np.cumsum(n, dtype=np.int32)
        ids = np.arange(n.sum(), dtype=np.int32)
        ids += np.repeat(self._ends[which] - ends, n)
        ids = self._ids[ids]
        # Where each text's ids begin: after those of the pieces before it.
        first = np.concatenate([np.zeros(1, np.int32), ends])[np.searchsorted(bounds, at)]
        ends = np.cumsum(self._lengths[ids], dtype=np.int32)
        character = np.cumsum((raw & 0xC0) != 0x80, dtype=np.int32)
        before = np.concatenate([np.zeros(1, np.int32), character])[at[:-1]]
        starts = character[ends - self._lengths[ids]] - 1 - np.repeat(before, np.diff(first)) if len(ids) else ids
        offsets = pa.array(first)
        return pa.ListArray.from_arrays(offsets, pa.array(ids)), pa.ListArray.from_arrays(offsets, pa.array(starts))


class Decoder:
    """Ids to bytes by one rank file."""

    def __init__(self, ranks_file: str) -> None:
        byte = {c: b for b, c in enumerate(byte_characters())}
        vocabulary = spelled_vocabulary(read_ranks(ranks_file))
        tokens = [b""] * (max(vocabulary.values()) + 1)
        for word, i in vocabulary.items():
            tokens[i] = bytes(byte[c] for c in word)
        self._tokens = pa.array(tokens, pa.large_binary())

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The bytes of each list of ids; null for a null list or one that holds a null."""
        tokens = pa.LargeListArray.from_arrays(ids.offsets.cast(pa.int64()), self._tokens.take(ids.values))
        joined = pc.binary_join(tokens, pa.scalar(b"", pa.large_binary())).cast(pa.binary())
        return pc.if_else(ids.is_valid(), joined, pa.scalar(None, pa.binary()))


@functools.lru_cache(maxsize=2)
def load_encoder(ranks_file: str, split: str = SPLIT) -> Encoder:
    """One encoder for each file and worker, so that the pieces it knows serve all tasks."""
    return Encoder(ranks_file, split)


@functools.lru_cache(maxsize=2)
def load_decoder(ranks_file: str) -> Decoder:
    return Decoder(ranks_file)


def encode_texts(
    docs: DataFrame, ranks_file: str, split: str = SPLIT, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Token ids of every whole text: ``doc_id``, ``ids`` and ``starts``.

    ``starts`` has, for each id, the character of the text (from 0) in which the token's
    bytes begin; a character that is split between tokens stands there once for each.
    A null text is an empty one, and bytes that are not UTF-8 read as U+FFFD.  Rows stay
    as they are, repeated ones too, and other columns are not read.
    """
    narrow = docs.select(F.col(doc_id).alias("doc_id"), whole_text(text).alias("text"))
    numbers = T.ArrayType(T.IntegerType())
    schema = T.StructType([narrow.schema["doc_id"], T.StructField("ids", numbers), T.StructField("starts", numbers)])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(ranks_file, split)
        for batch in batches:
            for part in sliced(batch, 1, _SLICE):
                ids, starts = encoder.encode(part.column(1))
                yield pa.RecordBatch.from_arrays([part.column(0), ids, starts], ["doc_id", "ids", "starts"])

    return narrow.mapInArrow(encode, schema)


def decode_ids(tokens: DataFrame, ranks_file: str, ids: str = "ids") -> DataFrame:
    """All columns of ``tokens`` and ``decoded``, the bytes that its ids stand for.

    Ids that begin or end inside a character give its single bytes; ``make_valid_utf8``
    turns what is left of it into U+FFFD.  Null ids, or a null among them, give null.
    """
    schema = T.StructType([f for f in tokens.schema if f.name.lower() != "decoded"])
    kept = tokens.select([F.col("`" + f.name.replace("`", "``") + "`") for f in schema])
    place = [f.name for f in schema].index(ids)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = load_decoder(ranks_file)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, decoder.decode(batch.column(place))], [*batch.schema.names, "decoded"])

    return kept.mapInArrow(decode, T.StructType([*schema, T.StructField("decoded", T.BinaryType())]))
