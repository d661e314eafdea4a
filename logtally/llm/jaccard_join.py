"""Documents whose word shingles overlap, found with PartEnum signatures.

Two sets that are similar enough differ in few elements.  If the hash domain is cut
into more parts than they can differ in, they agree on all of some part.  So each
set emits one signature per part (per subset of smaller parts), and similar sets are
certain to share one.  How many parts are needed depends on the sizes; sets are
therefore banded by size, and a set near a band's lower edge takes part in the band
below as well.

Sets that share a signature are compared in groups of bounded size, first by summaries
of a sixteenth of their size.  Only sets that may still have a partner are then compared
whole.  They are sent as compressed texts, which take a third of the room of their shingles,
and each group reports the links that connect it, not all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logtally.llm.common import WHITE_SPACE, as_row, written
from logtally.llm.components import connected_components

# A part may hold DIFFERENCES differing elements; it is cut into SUBPARTS, of which all but so many agree.
DIFFERENCES, SUBPARTS = 1, 2
BAND_RATIO = 1.25
# Sets that are compared with each other in one task, and the shingles that these may have together.
GROUP, GROUP_SHINGLES = 2048, 1 << 22
# Buckets of signatures for each task that groups them.
BUCKETS = 64
# Signatures keep 48 bits, which compress better; two that happen to be equal cost a comparison.
_KEPT_BITS = np.uint64(2**64 - 2**16)
_LOWER = bytes(range(256)).lower()
# Which bytes separate words: those that bytes.split() splits on.
_SPACE = np.isin(np.arange(256), np.frombuffer(WHITE_SPACE.encode(), dtype=np.uint8))
_MIX = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xFF51AFD7ED558CCD)


def _mixed(x: np.ndarray, seed: int = 0) -> np.ndarray:
    x = x ^ np.uint64((seed * _MIX[0] + _MIX[1]) & (2**64 - 1))
    x ^= x >> np.uint64(33)
    x *= np.uint64(_MIX[2])
    x ^= x >> np.uint64(29)
    return x


def _distinct(x: np.ndarray) -> np.ndarray:
    """The sorted distinct values; for hashes, sorting is several times faster than ``np.unique``."""
    x = np.sort(x)
    return x[np.append(True, x[1:] != x[:-1])] if len(x) else x


def _letter_values(x: np.ndarray) -> np.ndarray:
    return _mixed(_mixed(x, 1), 2)


# The values of all bytes at the first 64 places of a word.
_LETTERS = _letter_values(np.arange(64 * 256, dtype=np.uint64))


def word_hashes(raw: bytes) -> np.ndarray:
    """A 64-bit hash of each word: the sum of a random value for every byte at its place."""
    letters = np.frombuffer(raw, dtype=np.uint8)
    at = np.flatnonzero(~_SPACE[letters])
    if not len(at):
        return np.zeros(0, dtype=np.uint64)
    first = np.flatnonzero(np.append(True, at[1:] != at[:-1] + 1))
    place = at - np.repeat(at[first], np.diff(np.append(first, len(at))))
    which = place * 256 + letters[at]
    short = place.max() * 256 + 256 <= len(_LETTERS)
    return np.add.reduceat(_LETTERS[which] if short else _letter_values(which.astype(np.uint64)), first)


def shingles(text: str | None, words: int) -> np.ndarray:
    """The sorted distinct 64-bit hashes of a text's runs of ``words`` words.

    A-Z count as a-z.  A text with fewer words is one shingle; one without words has none.
    """
    hashed = word_hashes((text or "").encode().translate(_LOWER))
    # A short text's only shingle is as long as the text, which tells it from the others.
    length = min(words, len(hashed))
    out = np.full(len(hashed) - length + 1 if length else 0, length, dtype=np.uint64)
    for i in range(length):
        out = _mixed(out + hashed[i : i + len(out)], i)
    return _distinct(out)


def _bands(largest: int) -> list[int]:
    """Lower edges of the size bands; the last edge is above ``largest``."""
    edges = [1]
    while edges[-1] <= largest:
        edges.append(max(edges[-1] + 1, int(edges[-1] * BAND_RATIO)))
    return edges


@lru_cache(maxsize=4096)
def _parts(differences: int, smallest: int) -> tuple[int, int]:
    """Parts that sets may need, and how many of them are spare.

    Unrelated sets agree on an empty part, so only parts with elements should count.
    With as many spare parts as a set of the ``smallest`` size is likely to leave
    empty, similar sets still agree on one that is not.  Small sets would need more
    and more of them and get none.
    """
    base, spare = differences // (DIFFERENCES + 1) + 1, 0
    while spare <= base:
        elements = smallest * (SUBPARTS - DIFFERENCES) / ((base + spare) * SUBPARTS)
        weak = (base + spare) * (1 - (1 - math.exp(-elements)) ** math.comb(SUBPARTS, DIFFERENCES))
        need = math.ceil(weak + 1.5 * math.sqrt(weak))
        if need <= spare:
            return base + spare, spare
        spare = need
    return base, 0


@lru_cache(maxsize=4096)
def _edges(cells: int) -> np.ndarray:
    """Where the hash domain is cut into so many cells."""
    return np.arange(1, cells, dtype=np.uint64) * np.uint64(2**64 // cells)


def _running_sums(x: np.ndarray) -> np.ndarray:
    return np.append(np.uint64(0), np.cumsum(_mixed(x, 1)))


def _part_signatures(x: np.ndarray, running: np.ndarray, differences: int, smallest: int, depth: int) -> list[np.ndarray]:
    """Signatures that two sets share if at most ``differences`` elements are in just one of them.

    ``x`` is sorted, so each part of the hash domain is a run of it; ``running`` are its running sums.
    """
    parts, spare = _parts(differences, smallest)
    cells = parts * SUBPARTS
    ends = np.concatenate([[0], np.searchsorted(x, _edges(cells)), [len(x)]])
    sums = running[ends]
    sums = (sums[1:] - sums[:-1]).reshape(parts, SUBPARTS)
    counts = np.diff(ends).reshape(parts, SUBPARTS)
    place = np.arange(parts, dtype=np.uint64)
    found, empty = [], []
    for k, chosen in enumerate(combinations(range(SUBPARTS), SUBPARTS - DIFFERENCES)):
        content = _mixed(place, k + 2)
        for c in chosen:
            content = _mixed(content + sums[:, c], c)
        found.append(content)
        empty.append(counts[:, list(chosen)].sum(axis=1) == 0)
    found, empty = np.stack(found), np.stack(empty)
    out = [found[~empty]]
    if empty.any(axis=0).sum() > spare:
        # Too many are empty, so these count too.  Small sets that agree on one are cut anew.
        if depth and differences < 16:
            anew = np.sort(_mixed(x, depth))
            again = np.concatenate(_part_signatures(anew, _running_sums(anew), differences, smallest, depth - 1))
            out += [_mixed(again + s) for s in found[empty]]
        else:
            out.append(found[empty])
    return out


def signatures(x: np.ndarray, percent: int) -> np.ndarray:
    """The PartEnum signatures of a set for a Jaccard similarity of ``percent`` or more."""
    if not len(x):
        return x
    edges, running = _bands(len(x)), _running_sums(x)
    out, band = [], len(edges) - 2
    while band >= 0:
        # The smaller set of a pair is in this band: sizes up to `top`, and the pair differs in
        # at most top * (100 - percent) / percent elements.
        top = edges[band + 1] - 1
        found = np.concatenate(_part_signatures(x, running, top * (100 - percent) // percent, edges[band], 1))
        out.append(_mixed(found, band + 10))
        if 100 * (edges[band] - 1) < percent * len(x):
            break
        band -= 1
    return _distinct(np.concatenate(out) & _KEPT_BITS)


def summary(x: np.ndarray) -> np.ndarray:
    """Four bits for each of about as many equal cells of the hash domain as the set has elements, two cells a byte.

    A cell holds a sum over its elements, so adding neighbours gives the summary with half
    as many cells, and two sets have no more different cells than elements that only one has.
    """
    bits = max(1, round(math.log2(max(1, len(x)))))
    edges = np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits)
    sums = np.diff(_running_sums(x)[np.concatenate([[0], np.searchsorted(x, edges), [len(x)]])]).astype(np.uint8)
    return sums[::2] & 15 | sums[1::2] << 4


def _summed_to(cells: int, packed: np.ndarray) -> np.ndarray:
    """A summary with only so many cells, one a byte."""
    return np.stack([packed & 15, packed >> 4], axis=1).reshape(cells, -1).sum(axis=1, dtype=np.uint8) & 15


def may_link(summaries: list[np.ndarray], sizes: list[int], percent: int) -> np.ndarray:
    """Which sets may be linked with another one, as far as their summaries tell."""
    size, cells = np.array(sizes), np.array([2 * len(s) for s in summaries])
    found = np.zeros(len(size), dtype=bool)
    for n in np.unique(cells):
        own = np.flatnonzero(cells == n)
        larger = np.flatnonzero((cells > n) & (percent * size <= 100 * size[own].max()))
        which = np.concatenate([own, larger])
        # Sets with more cells are summed up to as many as the smaller ones have.
        same = np.stack([_summed_to(n, summaries[i]) for i in which])
        for i in range(len(own)):
            a, b = size[which[i]], size[which[i + 1 :]]
            differ = (same[i + 1 :] != same[i]).sum(axis=1)
            linked = (differ * (100 + percent) <= (a + b) * (100 - percent)) & (100 * np.minimum(a, b) >= percent * np.maximum(a, b))
            found[which[i + 1 :][linked]] = True
            found[which[i]] |= linked.any()
    return found


def _key(x: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(x.tobytes()) - 2**63


def _signed(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``doc_id``, ``text_hash``, ``n_shingles``, ``key`` (a hash of the set), ``signatures`` and ``summary``.

    Copies have equal sets; within a task only the first of them carries signatures and a summary.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                sizes, keys, signed, summaries = [], [], [], []
                for text in part.column(1):
                    x = shingles(text.as_py(), words)
                    key = _key(x)
                    sizes.append(len(x))
                    keys.append(key if len(x) else None)
                    signed.append(signatures(x, percent).view(np.int64) if key not in seen else [])
                    summaries.append(summary(x).tobytes() if len(x) and key not in seen else None)
                    seen.add(key)
                columns = [part.column(0), part.column(2), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64())]
                columns += [pa.array(signed, pa.list_(pa.int64())), pa.array(summaries, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    schema = T.StructType.fromDDL(
        "doc_id long, text_hash long, n_shingles long, key long, signatures array<long>, summary binary"
    )
    return docs.withColumn("text_hash", F.xxhash64("text")).mapInArrow(sign, schema)


def _groups(signed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Set keys that share a signature: ``members`` (sorted, each group once), and the crowds.

    A crowd is a signature that more than GROUP sets have.  It is not kept as one
    group but as one row per set: ``sig`` and ``key``.  Signatures with so many sets
    that they would fill a good part of a task never reach the grouping.  To find them
    without shuffling every signature twice, signatures are first counted by bucket:
    a bucket has at least as many rows as any signature in it.
    """
    parts, limit = int(signed.sparkSession.conf.get("spark.sql.shuffle.partitions")), GROUP
    rows = signed.where("size(signatures) > 0").select(F.explode("signatures").alias("sig"), "key")
    bucket = F.pmod(F.shiftright("sig", 16), F.lit(BUCKETS * parts))
    buckets = written(rows.groupBy(bucket.alias("_bucket")).agg(F.count("*").alias("_rows")), "signature-buckets")
    # A quarter of a task's share; at most 4 * parts buckets can have more.
    share = (buckets.agg(F.sum("_rows")).first()[0] or 0) // (4 * parts)
    full = F.broadcast(buckets.where(F.col("_rows") > max(limit, share)).select("_bucket"))
    counts = rows.join(full, bucket == F.col("_bucket"), "left_semi").groupBy(F.col("sig").alias("_crowd")).count()
    crowded = written(counts.where(F.col("count") > limit).select("_crowd"), "crowded-signatures")
    apart = rows.join(crowded, F.col("sig") == F.col("_crowd"), "left_semi")
    few = rows.join(crowded, F.col("sig") == F.col("_crowd"), "left_anti").select(F.col("sig").alias("place"), "key")

    def group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Collect the keys of each place; rows come sorted by place."""
        place, key, crowd = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), None
        for batch in batches:
            place = np.append(place, batch.column(0).to_numpy())
            key = np.append(key, batch.column(1).to_numpy())
            # The last place may go on in the next batch.
            last = int(np.searchsorted(place, place[-1])) if len(place) else 0
            yield _members(place[:last], key[:last], limit, crowd)
            place, key = place[last:], key[last:]
            if len(place) > 4 * limit:
                key = _distinct(key)
                place = place[: len(key)]
            if len(place) > 4 * limit:
                # A crowd is given out as it comes, not held.
                crowd = int(place[0])
                yield _members(place, key, limit, crowd)
                place, key = place[:0], key[:0]
        yield _members(place, key, limit, crowd)

    sorted_rows = few.repartition(parts, "place").sortWithinPartitions("place")
    found = written(sorted_rows.mapInArrow(group, "crowd long, members array<long>").distinct(), "candidates")
    crowds = found.where("crowd is not null").select(F.col("crowd").alias("sig"), F.explode("members").alias("key"))
    return found.where("crowd is null").select("members"), written(apart.unionByName(crowds).distinct(), "crowds")


def _members(place: np.ndarray, key: np.ndarray, limit: int, crowd: int | None) -> pa.RecordBatch:
    """The sorted distinct keys of every place that has two or more.

    ``crowd`` names the place if it has more than ``limit``, or is the one given, of which others were given out before.
    """
    starts = np.flatnonzero(np.append(True, place[1:] != place[:-1])) if len(place) else np.zeros(0, dtype=np.int64)
    sizes = np.diff(np.append(starts, len(place)))
    wanted = (sizes > 1) | (place[starts] == crowd) if crowd is not None else sizes > 1
    names, members = [], []
    for s, n in zip(starts[wanted].tolist(), sizes[wanted].tolist(), strict=True):
        keys, own = _distinct(key[s : s + n]), int(place[s])
        if len(keys) > limit or own == crowd:
            names.append(own)
            members.append(keys)
        elif len(keys) > 1:
            names.append(None)
            members.append(keys)
    return pa.RecordBatch.from_arrays([pa.array(names, pa.int64()), pa.array(members, pa.list_(pa.int64()))], ["crowd", "members"])


def _chunks(sets: Column, shingles: Column) -> Column:
    """How many chunks to deal sets into, so that two chunks hold about GROUP sets and GROUP_SHINGLES shingles at most."""
    fits = (sets <= 2) | ((sets <= GROUP) & (shingles <= GROUP_SHINGLES))
    needed = F.greatest(F.ceil(sets * 2 / GROUP), F.ceil(shingles * 2 / GROUP_SHINGLES))
    return F.when(fits, 1).otherwise(F.least(sets, needed))


def _in_cells(rows: DataFrame, key: str, chunks: Column) -> DataFrame:
    """Copy each row to every pair of chunks that its own chunk is in (``_cell``); one chunk is one cell."""
    own = F.pmod(F.xxhash64(key), chunks)
    dealt = rows.select("*", chunks.alias("_n"), own.alias("_a"), F.explode(F.sequence(F.lit(0), chunks - 1)).alias("_b"))
    dealt = dealt.where("_n = 1 or _a != _b")
    return dealt.withColumn("_cell", F.least("_a", "_b") * F.col("_n") + F.greatest("_a", "_b"))


def _comparisons(signed: DataFrame, classes: DataFrame) -> DataFrame:
    """Which sets to compare with which: ``unit`` and ``key``, all that share a signature within some unit.

    A family of near copies shares signatures in a great many combinations.  Its sets are
    cheaper to compare all at once; where groups merely chain up, each is cheaper to compare
    by itself.  Either way, what is too large for one task is dealt into cells.
    """
    groups, crowds = _groups(signed)
    heads = crowds.groupBy(F.col("sig").alias("_crowd")).agg(F.min("key").alias("_head"), F.count("*").alias("_sets"))
    heads = written(heads, "crowd-heads")
    first = F.element_at("members", 1)
    chained = groups.select(first.alias("a"), F.explode("members").alias("b")).unionByName(
        crowds.join(heads, F.col("sig") == F.col("_crowd")).select(F.col("_head").alias("a"), F.col("key").alias("b"))
    )
    families = written(connected_components(chained), "families")

    # Rows to compare if every group is by itself, and if the family is one.
    none = F.lit(0)
    apart = groups.select(first.alias("_head"), F.size("members").cast("long").alias("_rows")).unionByName(
        heads.select("_head", (F.col("_sets") * _chunks(F.col("_sets"), none)).alias("_rows"))
    )
    apart = apart.join(families, F.col("_head") == F.col("node")).groupBy(F.col("component").alias("_family")).agg(F.sum("_rows").alias("_apart"))
    sizes = families.groupBy(F.col("component").alias("_own")).agg(F.count("*").alias("_size"))
    loose = apart.join(sizes, F.col("_family") == F.col("_own")).where(F.col("_size") * _chunks(F.col("_size"), none) > F.col("_apart"))
    loose = written(loose.select("_family"), "loose-families")

    in_loose = F.col("component") == F.col("_family")
    whole = families.join(loose, in_loose, "left_anti").select(F.col("component").alias("unit"), F.col("node").alias("key"))
    nodes = families.join(loose, in_loose, "left_semi").select("node")
    alone = groups.join(nodes, first == F.col("node"), "left_semi")
    alone = alone.select(F.xxhash64("members").alias("unit"), F.explode("members").alias("key"))
    crowd = crowds.join(heads.join(nodes, F.col("_head") == F.col("node"), "left_semi"), F.col("sig") == F.col("_crowd"), "left_semi")
    crowd = crowd.select(F.xxhash64("sig").alias("unit"), "key")
    units = whole.unionByName(alone).unionByName(crowd).join(classes, "key").select("unit", "key", "n_shingles")
    units = written(units, "units")

    totals = units.groupBy(F.col("unit").alias("_unit")).agg(F.count("*").alias("_sets"), F.sum("n_shingles").alias("_shingles"))
    totals = written(totals.where("_sets > 1"), "unit-sizes")
    sized = units.join(totals, F.col("unit") == F.col("_unit"))
    cells = _in_cells(sized, "key", _chunks(F.col("_sets"), F.col("_shingles")))
    return cells.select(F.xxhash64("unit", "_cell").alias("unit"), "key")


def _links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all that is linked within a group, as positions (at most one less than its sets)."""
    n = len(sets)
    size = np.array([len(x) for x in sets])
    if n == 2:
        shared = np.array([[0, len(np.intersect1d(*sets, assume_unique=True))]] * 2)
    else:
        found, at, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        # What one set alone has is shared with none.
        common = seen > 1
        row = np.repeat(np.arange(n), size)[common[at]]
        at, words = (np.cumsum(common) - 1)[at[common[at]]], found[common]
        shared = np.zeros((n, n), dtype=np.float32)
        for start in range(0, len(words), 8192):
            own = (at >= start) & (at < start + 8192)
            has = np.zeros((n, min(8192, len(words) - start)), dtype=np.float32)
            has[row[own], at[own] - start] = 1
            shared += has @ has.T
    linked = 100 * shared >= percent * (size[:, None] + size[None, :] - shared)
    out, todo = [], set(range(n))
    while todo:
        reached = [todo.pop()]
        for a in reached:
            new = [b for b in todo if linked[min(a, b), max(a, b)]]
            todo.difference_update(new)
            reached += new
            out += [(a, b) for b in new]
    return out


def packed(text: str) -> bytes:
    """A text as it is sent to each comparison: about a third of the size of its shingles."""
    return zstandard.compress(text.encode().translate(_LOWER))


def unpacked(data: bytes) -> str:
    """The text that ``packed`` was given, with a-z for A-Z."""
    return zstandard.decompress(data).decode()


def _compare(percent: int, words: int):
    """Links between the sets of a group, from rows that are sorted by group and hold packed texts."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, ids, texts = None, [], []

        def found() -> list[tuple[int, int]]:
            if len(ids) < 2:
                return []
            return [(ids[i], ids[j]) for i, j in _links([shingles(unpacked(x), words) for x in texts], percent)]

        for batch in batches:
            links = []
            for g, own, x in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if g != group:
                    links += found()
                    group, ids, texts = g, [], []
                ids.append(own)
                texts.append(x)
            yield pa.RecordBatch.from_pydict(
                {"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())}
            )
        links = found()
        yield pa.RecordBatch.from_pydict(
            {"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())}
        )

    return compare


def _possible(members: DataFrame, signed: DataFrame, percent: int, parts: int) -> DataFrame:
    """The ``members`` that may have a partner in their unit, judged by summaries."""

    def prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unit, keys, sizes, summaries = None, [], [], []

        def kept() -> list[tuple[int, int]]:
            return [(unit, k) for k, linked in zip(keys, may_link(summaries, sizes, percent), strict=True) if linked]

        def batch_of(rows: list[tuple[int, int]]) -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({n: pa.array([r[i] for r in rows], pa.int64()) for i, n in enumerate(("unit", "key"))})

        for batch in batches:
            rows = []
            for u, key, size, cells in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if u != unit:
                    rows += kept()
                    unit, keys, sizes, summaries = u, [], [], []
                keys.append(key)
                sizes.append(size)
                summaries.append(np.frombuffer(cells, dtype=np.uint8))
            yield batch_of(rows)
        yield batch_of(kept())

    wanted = members.select(F.col("key").alias("_key")).distinct()
    summaries = signed.where("summary is not null").select("key", "n_shingles", "summary")
    summaries = written(
        summaries.join(wanted, F.col("key") == F.col("_key"), "left_semi").dropDuplicates(["key"]).withColumnRenamed("key", "_key"),
        "summaries",
    )
    rows = members.join(summaries, F.col("key") == F.col("_key")).select("unit", "key", "n_shingles", "summary")
    return rows.repartition(parts, "unit").sortWithinPartitions("unit").mapInArrow(prune, "unit long, key long")


def _components(docs: DataFrame, words: int, percent: int, doc_id: str, text: str) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``text_hash``, ``n_shingles``, and its component's ``root`` and smallest id.

    Sets are linked, not ids, so rows that share an id but not their text are told apart.
    ``root`` is null for rows without an id or without words.
    """
    narrow = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    signed = written(_signed(narrow, words, percent), "signatures", compression="zstd")
    classes = written(
        signed.where("key is not null and doc_id is not null").groupBy("key").agg(
            F.min("doc_id").alias("first"), F.first("n_shingles").alias("n_shingles")
        ),
        "copies",
    )
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    members = written(_possible(written(_comparisons(signed, classes), "members"), signed, percent, parts), "possible")

    def one_of_each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            found = {_key(shingles(t, words)): t for t in batch.column(1).to_pylist()}
            new = [k for k in found if k not in seen]
            seen.update(new)
            columns = [pa.array(new, pa.int64()), pa.array([packed(found[k] or "") for k in new], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["_key", "packed"])

    wanted = classes.join(members.select("key").distinct(), "key", "left_semi")
    wanted = written(wanted.select(F.col("first").alias("doc_id")).distinct(), "wanted")
    texts = narrow.join(wanted, "doc_id", "left_semi").mapInArrow(one_of_each, "_key long, packed binary")
    compared = members.join(texts, F.col("key") == F.col("_key")).select("unit", "key", "packed")
    links = compared.repartition(parts, "unit").sortWithinPartitions("unit").mapInArrow(
        _compare(percent, words), "a long, b long"
    )
    joined = connected_components(links)
    rooted = classes.join(joined, F.col("key") == F.col("node"), "left").select(
        F.col("key").alias("_key"), "first", F.coalesce("component", "key").alias("root")
    )
    rooted = written(rooted, "roots")
    least = rooted.groupBy(F.col("root").alias("_root")).agg(F.min("first").alias("_component"))
    rooted = written(rooted.join(least, F.col("root") == F.col("_root")).select("_key", "root", "_component"), "components")
    known = F.col("doc_id").isNotNull()
    return signed.select("doc_id", "text_hash", "n_shingles", "key").join(rooted, F.col("key") == F.col("_key"), "left").select(
        "doc_id",
        "text_hash",
        "n_shingles",
        F.when(known, F.col("root")).alias("root"),
        F.when(known, F.coalesce("_component", "doc_id")).alias("component_id"),
    )


def similar_documents(
    docs: DataFrame, words: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_shingles`` and ``component_id``.

    Two documents are linked when they share at least ``percent`` percent of the
    distinct ``words``-word shingles that either has.  ``component_id`` is the smallest id
    that can be reached over links, the document's own included.  Null texts and texts
    without words are linked with nothing.  Rows without an id keep a null component;
    repeated rows and copies share one.  Other columns of ``docs`` are not read.
    """
    return _components(docs, words, percent, doc_id, text).select("doc_id", "n_shingles", "component_id")


def keep_one_of_each(
    docs: DataFrame, words: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row of ``docs`` from every component, with its smallest id; rows without an id or without words stay."""
    found = _components(docs, words, percent, doc_id, text).where("root is not null")
    texts = written(found.groupBy("root", "doc_id", "text_hash").agg(F.count("*").alias("_rows")), "component-texts")
    kept = texts.groupBy(F.col("root").alias("_root")).agg(F.min(F.struct("doc_id", "text_hash")).alias("_kept"))
    judged = texts.join(kept, F.col("root") == F.col("_root")).select(
        F.col("doc_id").alias("_id"),
        F.col("text_hash").alias("_hash"),
        "_rows",
        (F.struct("doc_id", "text_hash") == F.col("_kept")).alias("_stays"),
    )
    touched = written(judged.where("not _stays or _rows > 1"), "copies-gone")
    rows = docs.select(
        as_row(docs), F.col(doc_id).cast("long").alias("_own_id"), F.xxhash64(F.col(text).cast("string")).alias("_own_hash")
    )
    same = (F.col("_own_id") == F.col("_id")) & (F.col("_own_hash") == F.col("_hash"))
    single = rows.join(touched, same, "left_anti").select("_row.*")
    repeated = touched.where("_stays")
    if repeated.isEmpty():
        return single
    return single.unionByName(
        rows.join(repeated, same, "left_semi").dropDuplicates(["_own_id", "_own_hash"]).select("_row.*")
    )
