"""Periodic runs of words: stretches where the same few words repeat over and over.

A run with period q and at least four periods holds a whole aligned block of about q
words and that block's next copy, q words on.  So for each power of two, blocks of
that many words are compared with every place in the window that follows them, by
the sum of squared differences.  Number-theoretic transforms give these sums for all
places at once, without rounding.  A sum of zero is a copy; its distance is the
period of a candidate, which grows to both sides as long as the words agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logtally.llm.common import sliced, whole_text

# A run has at least this many words and this many periods.
LEAST_WORDS, LEAST_PERIODS = 6, 4
# 3 is a primitive root of this prime, and 2**23 divides it less one.
PRIME, ROOT = 998_244_353, 3
# Numbers that are transformed at once.
_AT_ONCE = 1 << 20

RUN = T.StructType([T.StructField(n, T.LongType()) for n in ("start", "length", "period")])


def transform(rows: np.ndarray, inverse: bool = False) -> np.ndarray:
    """The number-theoretic transform of each row, whose length is a power of two; PRIME is the modulus."""
    count, n = rows.shape
    root = pow(ROOT, (PRIME - 1) // n, PRIME)
    root = pow(root, -1, PRIME) if inverse else root
    powers = np.ones(n, dtype=np.uint64)
    for i in range(n.bit_length() - 1):
        powers[1 << i : 2 << i] = powers[: 1 << i] * np.uint64(pow(root, 1 << i, PRIME)) % PRIME
    # Each round splits the even from the odd places of half as long a transform.
    out = rows.reshape(count, n, 1)
    while (half := out.shape[1] // 2) >= 1:
        low, high = out[:, :half], out[:, half:]
        done = out.shape[2]
        turned = high * powers[:: half][:done] % PRIME
        out = np.concatenate([low + turned, low + (PRIME - turned)], axis=2) % PRIME
    out = out.reshape(count, n)
    return out * np.uint64(pow(n, -1, PRIME)) % PRIME if inverse else out


def block_copies(values: np.ndarray, starts: np.ndarray, size: int, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (block, distance): where a block of ``size`` values stands again, 1 to ``reach`` places on.

    ``values`` are below PRIME and go on for ``size + reach`` places after every start.  The
    sums are exact remainders, so every copy is found; another place is taken for one
    with the chance of 1 in half of PRIME, if the values were drawn at random.
    """
    n = 1 << (2 * size + reach - 1).bit_length()
    blocks, distances = [], []
    for at in range(0, len(starts), max(1, _AT_ONCE // n)):
        some = starts[at : at + max(1, _AT_ONCE // n)]
        window = np.zeros((len(some), n), dtype=np.uint64)
        window[:, : size + reach] = values[some[:, None] + np.arange(size + reach)]
        block = np.zeros_like(window)
        block[:, :size] = window[:, size - 1 :: -1]
        products = transform(transform(window) * transform(block) % PRIME, inverse=True)[:, size - 1 : size + reach]
        squares = np.cumsum(window * window % PRIME, axis=1)
        own = squares[:, size - 1 : size]
        there = squares[:, size - 1 : size + reach].copy()
        there[:, 1:] -= squares[:, :reach]
        hit = (own + there) % PRIME == 2 * products % PRIME
        b, d = np.nonzero(hit[:, 1:])
        blocks.append(b + at)
        distances.append(d + 1)
    none = [np.zeros(0, dtype=np.int64)]
    return np.concatenate(blocks or none), np.concatenate(distances or none)


def _agreeing(a: np.ndarray, b: np.ndarray, at: np.ndarray, distance: np.ndarray) -> np.ndarray:
    """How many words from ``at`` on equal those ``distance`` further; ``a`` and ``b`` end with unequal words."""
    last = len(a) - 1
    count = np.zeros(len(at), dtype=np.int64)
    going = np.arange(len(at))
    width = 8
    while len(going):
        place = (at + count)[going][:, None] + np.arange(width)
        same = a[np.minimum(place, last)] == b[np.minimum(place + distance[going][:, None], last)]
        whole = same.all(axis=1)
        count[going] += np.where(whole, width, same.argmin(axis=1))
        going = going[whole]
        width = min(2 * width, max(8, _AT_ONCE // max(1, len(going))))
    return count


def _inside(runs: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Whether one of the ``runs``, which are sorted, holds all words from ``start`` to before ``end``."""
    reached = np.maximum.accumulate(np.append(0, runs[:, 0] + runs[:, 1]))
    return reached[np.searchsorted(runs[:, 0], start, side="right")] >= end


def find_runs(words: np.ndarray) -> np.ndarray:
    """All runs in a sequence of word numbers, as rows ``start, length, period`` by start, then period.

    A run cannot be longer with its period, which is its smallest.  Numbers that occur
    once separate texts: no run holds one.
    """
    n = len(words)
    order = np.argsort(words, kind="stable")
    again = np.flatnonzero(words[order[1:]] == words[order[:-1]])
    # Words until the same word comes again.  Inside a run that is at most its period.
    gap = np.full(n, n + 1, dtype=np.int64)
    gap[order[again]] = order[again + 1] - order[again]
    rng = np.random.default_rng(0)
    values = rng.integers(1, PRIME, int(words.max(initial=0)) + 2, dtype=np.uint64)
    forth = [np.append(words, end) for end in (-1, -2)]
    back = [np.append(words[::-1], end) for end in (-1, -2)]
    runs = np.zeros((0, 3), dtype=np.int64)
    size = 2
    while size <= n:
        gap = gap[: len(gap) // 2 * 2].reshape(-1, 2).max(axis=1)  # the widest gap of each block
        least, most = -(-(2 * size - 1) // 3), -(-(4 * size - 1) // 3) - 1
        starts = np.flatnonzero(gap <= most) * size
        # A block and its copy inside a known run only show that run again.
        starts = starts[~_inside(runs, starts, starts + size + most)]
        if len(starts):
            first, last = int(starts[0]), int(starts[-1])
            near = np.append(words[first : last + size + most], np.full(size + most, len(values) - 1))
            block, period = block_copies(values[near], starts - first, size, most)
            at = starts[block]
            new = (period >= least) & ~_inside(runs, at, at + size + period)
            at, period = at[new], period[new]
            # Of neighbouring blocks with one distance, the first stands for all.
            by = np.lexsort((at, period))
            at, period = at[by], period[by]
            head = np.ones(len(at), dtype=bool)
            head[1:] = (np.diff(at) != size) | (np.diff(period) != 0)
            at, period = at[head], period[head]
            right = _agreeing(*forth, at, period)
            left = _agreeing(*back, n - at - period, period)
            found = np.stack([at - left, left + right + period, period], axis=1)
            enough = np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
            runs = np.concatenate([runs, found[(right > 0) & (found[:, 1] >= enough)]])
            runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
            # The same stretch with a multiple of its period is the same run.
            runs = runs[np.any(np.diff(runs[:, :2], axis=0, prepend=-1) != 0, axis=1)]
        elif LEAST_PERIODS * most > n:
            break
        size *= 2
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts, one after the other, and how many come before each text and in all."""
    parts = pc.ascii_split_whitespace(texts.cast(pa.large_string()))
    flat = parts.flatten()
    real = pc.greater(pc.binary_length(flat), 0)
    before = np.concatenate([[0], np.cumsum(real.to_numpy(zero_copy_only=False))])
    ends = np.cumsum(pc.list_value_length(parts).to_numpy(zero_copy_only=False).astype(np.int64))
    return flat.filter(real), before[np.concatenate([[0], ends])]


def periodic_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every text's runs, and the text without their repetitions: ``doc_id, runs, collapsed``.

    Words are separated by ASCII white space.  ``runs`` is an array of ``start, length,
    period`` in words, by start, then period.  ``collapsed`` has the words, with one space
    between them, that no run repeats: of each run, its first period stays.  A null or
    empty text has no runs and an empty ``collapsed``; bytes that are not UTF-8 read as
    U+FFFD.  Rows stay as they are, repeated ones too, and other columns are not read.
    """
    narrow = docs.select(F.col(doc_id).alias("doc_id"), whole_text(text).alias("text"))
    schema = T.StructType([
        narrow.schema["doc_id"], T.StructField("runs", T.ArrayType(RUN)), T.StructField("collapsed", T.StringType())
    ])

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in sliced(batch, 1):
                words, first = _words(part.column(1))
                distinct = words.dictionary_encode()
                # One number that occurs nowhere else stands after each text.
                numbers = np.insert(
                    distinct.indices.to_numpy().astype(np.int64), first[1:], len(distinct.dictionary) + np.arange(len(part))
                )
                runs = find_runs(numbers)
                of = np.searchsorted(first[1:] + np.arange(1, len(part) + 1), runs[:, 0], side="right")
                repeated = np.zeros(len(numbers) + 1, dtype=np.int64)
                np.add.at(repeated, runs[:, 0] + runs[:, 2], 1)
                np.add.at(repeated, runs[:, 0] + runs[:, 1], -1)
                keep = np.delete(np.cumsum(repeated[:-1]) == 0, first[1:] + np.arange(len(part)))
                kept = np.concatenate([[0], np.cumsum(keep)])[first]
                texts = pa.LargeListArray.from_arrays(pa.array(kept), words.filter(pa.array(keep)))
                own = runs - np.stack([first[of] + of, 0 * of, 0 * of], axis=1)
                each = np.concatenate([[0], np.cumsum(np.bincount(of, minlength=len(part)))]).astype(np.int32)
                lists = pa.StructArray.from_arrays([pa.array(c) for c in own.T.copy()], RUN.names)
                joined = pc.binary_join(texts, pa.scalar(" ", pa.large_string())).cast(pa.string())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.ListArray.from_arrays(pa.array(each), lists), joined], schema.names
                )

    return narrow.mapInArrow(collapse, schema)
