"""Removal of text that another document has already said, from 50 bytes on.

Repeated passages are neighbours in sorted suffixes.  Sorting every suffix of a corpus
would move it many times over, so the suffixes are thinned out twice before they
travel:

* Only anchors are sorted: positions that the text around them picks, at least one in
  every 50 bytes, and the same ones wherever the same 50 bytes stand.
* An anchor whose first bytes occur nowhere else cannot be in a repeated passage.  A
  first exchange of short fingerprints finds those.

An anchor may stand in very many places, such as a rule of dashes.  Then each LENGTH bytes
around it are looked up by themselves, by their hash, so that no task has to hold them all.

What is left is sorted where it is read, and each run is front-coded: a suffix is stored
as the length of the prefix it shares with the one before, and the rest.  The runs are
merged by a loser tree that knows these lengths and compares two strings only where
the lengths do not decide.  What lies around equal anchors is then judged by array
operations, for many anchors at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.llm.common import written

# Bytes of a repeated string, and of the anchor that is looked for in it.
LENGTH, ANCHOR = 50, 28
SIDE = LENGTH - ANCHOR
# Bytes of text that are hashed at a time.
BLOCK = 1 << 16
# Bytes of text that a task turns into one run.
RUN_BYTES = 3 << 20
# Places of an anchor that are judged in one group.
CROWD = 1 << 14
# Crowded anchors that every task is told about (8 bytes each).  Where a corpus has more of them, those
# with the fewest places are merged like any other.
MAX_CROWDED = 1 << 21
# Merged strings that are judged together.
JUDGED = 1 << 16
_BASE = 0x9E3779B97F4A7C15
_NONE = np.uint64(2**64 - 1)
_FINGERPRINTS = "part int, ids binary, counts binary, at binary, hash binary, times binary"
_RUN = "part int, shared binary, rest binary, docs binary, at binary, before binary, after binary, windows binary, repeats binary"
_REPEATED = "part int, docs binary, counts binary, places binary, crowded array<struct<places: long, anchor: long>>"
_REMOVED = "part int, docs binary, counts binary, places binary"


def _squeezed(x: np.ndarray, steps: bool = False) -> bytes:
    """Numbers for an exchange: all their lowest bytes, then all the next ones, compressed.

    With ``steps``, what is stored is the step from each row to the next, which is small in sorted rows.
    """
    if steps:
        x = np.diff(x, axis=0, prepend=np.zeros((1, *x.shape[1:]), dtype=x.dtype))
    return zstandard.compress(np.ascontiguousarray(x).view(np.uint8).reshape(-1, x.itemsize).T.tobytes(), 1)


def _loosened(raw: bytes, kind: str, width: int = 1, steps: bool = False) -> np.ndarray:
    """What ``_squeezed`` made smaller; ``width`` numbers are a row."""
    planes = np.frombuffer(zstandard.decompress(raw), dtype=np.uint8).reshape(np.dtype(kind).itemsize, -1)
    x = np.ascontiguousarray(planes.T).view(kind).ravel()
    x = x if width == 1 else x.reshape(-1, width)
    return np.cumsum(x, axis=0, dtype=x.dtype) if steps else x


def _slid(x: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over every ``width`` neighbours, by doubling."""
    done = 1
    while done < width:
        step = min(done, width - done)
        x = pick(x[: len(x) - step], x[step:])
        done += step
    return x


def _letters(x: np.ndarray) -> np.ndarray:
    h = (x.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _finished(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xFF51AFD7ED558CCD)
    return h ^ (h >> np.uint64(33))


def anchor_hashes(raw: bytes, at: np.ndarray) -> np.ndarray:
    """The hashes that ``anchors`` gives to the anchors at these positions."""
    value, text = _letters(np.arange(256)), np.frombuffer(raw, dtype=np.uint8)
    h = np.zeros(len(at), dtype=np.uint64)
    for k in range(ANCHOR):
        h = h * np.uint64(_BASE) + value[text[at + k]]
    return _finished(h)


def anchors(raw: bytes, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the anchors in texts that stand one after another.

    ``ends`` says where each text ends.  The bytes are hashed in blocks that fit a
    core's cache; a block also sees the neighbours that decide about its edges.
    """
    found = []
    for start in range(0, max(len(raw), 1), BLOCK):
        first = max(0, start - SIDE)
        last = start + BLOCK + SIDE + ANCHOR - 1
        inside = ends[np.searchsorted(ends, first, side="right") : np.searchsorted(ends, last)]
        at, h = _block_anchors(raw[first:last], inside - first)
        own = (at + first >= start) & (at + first < start + BLOCK)
        found.append((at[own] + first, h[own]))
    return np.concatenate([at for at, _ in found]), np.concatenate([h for _, h in found])


def _block_anchors(raw: bytes, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of the ANCHOR-byte strings in any LENGTH bytes, the one with the smallest hash is an anchor.

    ``ends`` says where texts end within ``raw``.
    """
    n = len(raw) - ANCHOR + 1
    if n < SIDE + 1:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
    h = _letters(np.frombuffer(raw, dtype=np.uint8))
    parts, width = {1: h}, 1
    while width < 16:
        power = np.uint64(pow(_BASE, width, 2**64))
        parts[2 * width] = parts[width][:-width] * power + parts[width][width:]
        width *= 2
    h = parts[16][:n] * np.uint64(pow(_BASE, 12, 2**64)) + parts[8][16 : 16 + n] * np.uint64(pow(_BASE, 4, 2**64)) + parts[4][24 : 24 + n]
    h = _finished(h)
    # Strings that would run into the next text are none.
    for end in ends.tolist():
        h[max(0, end - ANCHOR + 1) : end] = _NONE
    least = _slid(h, SIDE + 1, np.minimum)
    edge = np.zeros(SIDE, dtype=np.uint64)
    picked = _slid(np.concatenate([edge, least, edge]), SIDE + 1, np.maximum) == h
    at = np.flatnonzero(picked & (h != _NONE))
    return at, h[at]


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, bytes, np.ndarray, list]]:
    """Document ids, joined texts, their ends and the rows' other values, about RUN_BYTES at a time."""
    rows, size = [], 0
    for batch in batches:
        for row in zip(*(batch.column(i).to_pylist() for i in range(batch.num_columns)), strict=True):
            raw = (row[1] or "").encode()
            rows.append((row[0], raw, row[2:]))
            size += len(raw)
            if size >= RUN_BYTES:
                yield _joined(rows)
                rows, size = [], 0
    if rows:
        yield _joined(rows)


def _joined(rows: list) -> tuple[np.ndarray, bytes, np.ndarray, list]:
    return (
        np.array([r[0] for r in rows], dtype=np.int64),
        b"".join(r[1] for r in rows),
        np.cumsum([len(r[1]) for r in rows]),
        [r[2] for r in rows],
    )


def _dealt(x: int, parts: int) -> int:
    """A part for what may go to any."""
    return ((x * _BASE) % 2**64 >> 32) % parts


def _fingerprints(parts: int):
    """Each anchor's hash, dealt to the part that counts it.

    An anchor that a run of text has twice is repeated for certain.  Its places go to
    any part, and only the first of them is counted, with how many there are.
    """

    def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, raw, ends, _ in _texts(batches):
            at, h = anchors(raw, ends)
            if not len(at):
                continue
            doc = np.searchsorted(ends, at, side="right")
            at = at - np.append(0, ends)[doc]

            def row(p: int, own: np.ndarray, *counted: np.ndarray) -> pa.RecordBatch:
                used, counts = np.unique(doc[own], return_counts=True)
                packed = [_squeezed(ids[used]), _squeezed(counts.astype("<u4")), _squeezed(at[own].astype("<u4"), steps=True)]
                packed += [_squeezed(c.astype("<u4")) for c in counted] or [None, None]
                columns = [pa.array([p], pa.int32()), *(pa.array([v], pa.binary()) for v in packed)]
                return pa.RecordBatch.from_arrays(columns, ["part", "ids", "counts", "at", "hash", "times"])

            order = np.argsort(h, kind="stable")
            first = np.flatnonzero(np.append(True, h[order][1:] != h[order][:-1]))
            count = np.diff(np.append(first, len(h)))
            times = np.zeros(len(h), dtype=np.int64)
            times[order[first]] = count
            again = np.sort(order[np.repeat(count > 1, count)])
            if len(again):
                yield row(_dealt(int(ids[0]), parts), again)
            part = np.where(times > 0, (h % np.uint64(parts)).astype(np.int64), parts)
            order = np.argsort(part, kind="stable")
            edges = np.searchsorted(part[order], np.arange(parts + 1))
            for p in range(parts):
                own = order[edges[p] : edges[p + 1]]
                if len(own):
                    yield row(p, own, h[own] >> np.uint64(24), times[own])

    return fingerprints


def _packed(docs: np.ndarray, places: np.ndarray, parts: int) -> dict[str, pa.Array]:
    """What was found in documents, one row for each part that gathers documents.

    A row has the distinct documents, how many places each has, and the places.
    """
    part = ((docs.astype(np.uint64) * np.uint64(_BASE)) >> np.uint64(32)) % np.uint64(parts)
    order = np.lexsort((places if places.ndim == 1 else places[:, 0], docs, part))
    docs, places, part = docs[order], places[order].astype("<u4"), part[order]
    first = np.flatnonzero(np.append(True, docs[1:] != docs[:-1])[: len(docs)])
    used, starts = np.unique(part[first], return_index=True)
    counts = np.diff(np.append(first, len(docs))).astype("<u4")
    columns = {"part": pa.array(used.astype(np.int32)), "docs": [], "counts": [], "places": []}
    for low, high in zip(starts, np.append(starts[1:], len(first)), strict=True) if len(used) else ():
        columns["docs"].append(_squeezed(docs[first[low:high]], steps=True))
        columns["counts"].append(_squeezed(counts[low:high]))
        columns["places"].append(_squeezed(places[first[low] : first[high] if high < len(first) else len(docs)], steps=True))
    return {n: c if n == "part" else pa.array(c, pa.binary()) for n, c in columns.items()}


def _by_document(width: int):
    def by_document(key: tuple, rows: pa.Table) -> pa.Table:
        """All places of each document of a part; a place is ``width`` numbers."""
        read = lambda name, *form: np.concatenate([_loosened(x.as_py(), *form) for x in rows[name]])
        ids = np.repeat(read("docs", "<i8", 1, True), read("counts", "<u4"))
        order = np.argsort(ids, kind="stable")
        docs, starts = np.unique(ids[order], return_index=True)
        own = [x.tobytes() for x in np.split(read("places", "<u4", width, True)[order], starts[1:])]
        return pa.table({"doc_id": pa.array(docs, pa.int64()), "places": pa.array(own, pa.binary())})

    return by_document


def _repeated(crowd: int, parts: int):
    def repeated(key: tuple, rows: pa.Table) -> pa.Table:
        """The anchors of a part that are repeated, packed by the part that gathers their documents.

        One more row has the fingerprints that occur more than ``crowd`` times.
        """
        none = np.zeros(0, dtype="<u4")
        ids, places, hashes, times, sure = [np.zeros(0, dtype=np.int64)], [none], [none], [none], [np.zeros(0, dtype=bool)]
        for r in rows.to_pylist():
            ids.append(np.repeat(_loosened(r["ids"], "<i8"), _loosened(r["counts"], "<u4")))
            places.append(_loosened(r["at"], "<u4", steps=True))
            sure.append(np.full(len(ids[-1]), r["hash"] is None))
            if r["hash"] is not None:
                hashes.append(_loosened(r["hash"], "<u4"))
                times.append(_loosened(r["times"], "<u4"))
        ids, places, hashes, times, sure = map(np.concatenate, (ids, places, hashes, times, sure))
        order, counted = np.argsort(hashes, kind="stable"), np.flatnonzero(~sure)
        same = hashes[order][1:] == hashes[order][:-1]
        if len(order):
            sure[counted[order[np.append(same, False) | np.append(False, same)]]] = True
        first = np.flatnonzero(np.append(True, ~same))[: len(order)]
        total = np.add.reduceat(times[order].astype(np.int64), first) if len(order) else times
        many = np.flatnonzero(total > crowd)
        anchor = (np.uint64(key[0].as_py()) << np.uint64(32)) | hashes[order][first[many]].astype(np.uint64)
        found = _packed(ids[sure], places[sure], parts)
        rows = pa.table(found | {"crowded": pa.nulls(len(found["part"]), _CROWDED)})
        if not len(many):
            return rows
        crowded = [{"places": n, "anchor": a} for n, a in zip(total[many].tolist(), anchor.view(np.int64).tolist(), strict=True)]
        return pa.concat_tables([rows, pa.Table.from_pylist([{"crowded": crowded}], rows.schema)])

    return repeated


_CROWDED = pa.list_(pa.struct([("places", pa.int64()), ("anchor", pa.int64())]))


def _is_crowded(h: np.ndarray, crowded: np.ndarray, parts: int) -> np.ndarray:
    low = (h >> np.uint64(24)) & np.uint64(2**32 - 1)
    return np.isin(((h % np.uint64(parts)) << np.uint64(32)) | low, crowded)


def _stretches(at: np.ndarray, new: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of the windows that touch the one before; ``new`` starts another stretch anyway."""
    first = np.flatnonzero(new | np.append(True, np.diff(at) > LENGTH)[: len(at)])
    return first, np.append(first[1:], len(at))[: len(first)] - 1


def _windows(raw: bytes, ids: np.ndarray, ends: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The LENGTH bytes from every position in ``low`` to ``high``, by 128-bit hash.

    Returns ``(hash, hash, document, start, end)`` for the first document of the text that
    has them, and the spans ``(document, start, end)`` of the others, which are repeats.
    """
    edges = np.zeros(len(raw) + 2, dtype=np.int64)
    np.add.at(edges, low, 1)
    np.add.at(edges, high + 1, -1)
    at = np.flatnonzero(np.cumsum(edges) > 0)
    text, row = np.frombuffer(raw, dtype=np.uint8), np.searchsorted(ends, at, side="right")
    one, two = np.zeros(len(at), dtype=np.uint64), np.ones(len(at), dtype=np.uint64)
    for k in range(LENGTH):
        byte = text[at + k]
        one, two = (one ^ byte) * np.uint64(_BASE), (two ^ byte) * np.uint64(0xC2B2AE3D27D4EB4F)
        one, two = one ^ (one >> np.uint64(32)), two ^ (two >> np.uint64(29))
    order = np.lexsort((at, ids[row], two, one))
    a, b, place, own = one[order], two[order], at[order], row[order]
    new = np.append(True, (a[1:] != a[:-1]) | (b[1:] != b[:-1]))[: len(a)]
    repeat = ids[own] != ids[own[np.flatnonzero(new)[np.cumsum(new) - 1]]]
    start = np.append(0, ends)

    def spans(place: np.ndarray, own: np.ndarray, new: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        first, last = _stretches(place, new | np.append(True, own[1:] != own[:-1])[: len(own)])
        begin = start[own[first]]
        return first, np.stack([ids[own[first]], place[first] - begin, place[last] + LENGTH - begin], axis=1)

    first, kept = spans(place[~repeat], own[~repeat], new[~repeat])
    hashes = np.stack([a[~repeat][first], b[~repeat][first]], axis=1).view(np.int64)
    gone = np.sort(order[repeat])
    return np.hstack([hashes, kept]), spans(at[gone], row[gone], np.zeros(len(gone), dtype=bool))[1]


def _judge_windows(found: np.ndarray) -> np.ndarray:
    """Spans of the windows that a document with a smaller id has as well."""
    found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
    new = np.append(True, (found[1:, :2] != found[:-1, :2]).any(axis=1))[: len(found)]
    owner = found[np.flatnonzero(new)[np.cumsum(new) - 1], 2]
    return found[found[:, 2] > owner, 2:]


def decoded(shared: bytes, rest: bytes, length: int) -> Iterator[tuple[int, bytes]]:
    """Each string of a front-coded run with the length of the prefix it shares with the one before."""
    at, last = 0, b""
    for n in shared:
        end = at + length - n
        last = last[:n] + rest[at:end]
        at = end
        yield n, last


def merged(runs: list[Iterator[tuple[int, bytes]]]) -> Iterator[tuple[int, bytes, int]]:
    """Merge sorted runs with a loser tree: ``(shared prefix with the one before, string, run)``.

    Every waiting string keeps the length of the prefix that it shares with the last
    string that beat it.  Of two strings, the one that shares more with the last
    winner is smaller; only when both share as much are they compared.
    """
    size = 1
    while size < len(runs):
        size *= 2
    done = (-1, b"", -1, 0)

    def advance(run: int) -> tuple[int, bytes, int, int]:
        """The next string, also as a number: two of those are compared in one step."""
        entry = next(runs[run], None) if run < len(runs) else None
        return done if entry is None else (*entry, run, int.from_bytes(entry[1]))

    def play(a: tuple, b: tuple) -> tuple[tuple, tuple]:
        """Winner and loser."""
        if a[0] != b[0]:
            return (a, b) if a[0] > b[0] else (b, a)
        if a[0] < 0:
            return a, b
        if a[3] > b[3]:
            a, b = b, a
        _, string, run, number = b
        return a, (len(string) - ((a[3] ^ number).bit_length() + 7) // 8, string, run, number)

    losers = [done] * size
    level = [advance(r) for r in range(size)]
    while len(level) > 1:
        half = len(level) // 2
        games = [play(level[2 * i], level[2 * i + 1]) for i in range(half)]
        losers[half : 2 * half] = [loser for _, loser in games]
        level = [winner for winner, _ in games]
    winner = level[0]
    while winner[0] >= 0:
        yield winner[:3]
        at = (winner[2] + size) // 2
        winner = advance(winner[2])
        while at:
            loser = losers[at]
            # Most games are decided by the known lengths alone.
            if loser[0] > winner[0]:
                winner, losers[at] = loser, winner
            elif loser[0] == winner[0]:
                winner, losers[at] = play(winner, loser)
            at //= 2


def _strings(raw: bytes, at: np.ndarray, before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """One row of bytes per anchor: the anchor, what follows it and, backwards, what stands before it.

    Bytes beyond ``before`` and ``after``, where the text ends, are zero.
    """
    edge = np.zeros(LENGTH, dtype=np.uint8)
    padded = np.concatenate([edge, np.frombuffer(raw, dtype=np.uint8), edge])
    ahead = np.lib.stride_tricks.sliding_window_view(padded, LENGTH)[at + LENGTH]
    behind = np.lib.stride_tricks.sliding_window_view(padded, SIDE)[at + LENGTH - SIDE][:, ::-1]
    inside = np.hstack([np.arange(LENGTH) < ANCHOR + after[:, None], np.arange(SIDE) < before[:, None]])
    return np.hstack([ahead, behind]) * inside


def _anchor_parts(strings: np.ndarray, parts: int) -> np.ndarray:
    """The part that merges each anchor, picked by the anchor's own bytes."""
    h = np.zeros(len(strings), dtype=np.uint64)
    for word in np.ascontiguousarray(strings[:, :ANCHOR]).view("<u4").T:
        h = (h ^ word) * np.uint64(_BASE)
        h ^= h >> np.uint64(32)
    return (h % np.uint64(parts)).astype(np.int64)


def front_coded(strings: np.ndarray) -> tuple[bytes, bytes]:
    """Sorted rows of bytes as shared-prefix lengths and remaining bytes."""
    differ = np.ones((len(strings), strings.shape[1] + 1), dtype=bool)
    differ[1:, :-1] = strings[1:] != strings[:-1]
    shared = differ.argmax(axis=1)
    return shared.astype(np.uint8).tobytes(), strings[np.arange(strings.shape[1]) >= shared[:, None]].tobytes()


def _runs(parts: int, crowded: np.ndarray):
    """One front-coded run per part from the repeated anchors of about RUN_BYTES of text.

    Where a run has the same string from several documents, only the first of them
    has to travel: the others are repeats already, and their spans go to any part.
    ``crowded`` anchors travel as windows.
    """

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=1)
        for ids, raw, ends, more in _texts(batches):
            places = [np.unique(np.frombuffer(own, dtype="<u4")).astype(np.int64) for (own,) in more]
            row = np.repeat(np.arange(len(places)), [len(p) for p in places])
            at, doc = np.concatenate(places), ids[row]
            start = np.append(0, ends)[row]
            before, after = np.minimum(SIDE, at), np.minimum(SIDE, ends[row] - start - at - ANCHOR)
            # By document first: the sort by string keeps that order among equals.
            order = np.lexsort((at, doc))
            order = order[(before + after >= SIDE)[order]]
            at, doc, start, before, after = (x[order] for x in (at, doc, start, before, after))
            repeats = []
            if len(crowded):
                own = _is_crowded(anchor_hashes(raw, start + at), crowded, parts)
                place = (start + at)[own]
                windows, spans = _windows(raw, ids, ends, place - before[own], place - SIDE + after[own])
                repeats.append(spans)
                part = (windows[:, 0].view(np.uint64) % np.uint64(parts)).astype(np.int64) if len(windows) else windows[:, 0]
                for p in np.unique(part).tolist():
                    yield pa.RecordBatch.from_pylist([{"part": p, "windows": windows[part == p].tobytes()}], _RUN_SCHEMA)
                at, doc, start, before, after = (x[~own] for x in (at, doc, start, before, after))
            strings = _strings(raw, start + at, before, after)
            whole = np.hstack([strings, before[:, None].astype(np.uint8), after[:, None].astype(np.uint8)])
            part = _anchor_parts(strings, parts)
            order = np.argsort(whole.view(f"S{whole.shape[1]}").ravel(), kind="stable")
            order = order[np.argsort(part[order], kind="stable")]
            at, doc, before, after, strings, whole, part = (x[order] for x in (at, doc, before, after, strings, whole, part))
            new = np.append(True, (whole[1:] != whole[:-1]).any(axis=1))[: len(at)]
            repeat = doc != doc[np.flatnonzero(new)[np.cumsum(new) - 1]]
            spans = np.stack([doc, at - before, at + ANCHOR + after], axis=1).astype("<i8")
            repeats = np.concatenate([*repeats, spans[repeat]])
            if len(repeats):
                row = {"part": _dealt(int(ids[0]), parts), "repeats": _squeezed(repeats.astype("<i8"))}
                yield pa.RecordBatch.from_pylist([row], _RUN_SCHEMA)
            edges = np.searchsorted(part, np.arange(parts + 1))
            for p in np.unique(part).tolist():
                own = slice(edges[p], edges[p + 1])
                kept = np.flatnonzero(~repeat[own]) + edges[p]
                shared, rest = front_coded(strings[kept])
                row = {"part": p, "shared": shared, "rest": packer.compress(rest)}
                for name, values, kind in (("docs", doc, "<i8"), ("at", at, "<u4"), ("before", before, "u1"), ("after", after, "u1")):
                    row[name] = _squeezed(values[kept].astype(kind))
                yield pa.RecordBatch.from_pylist([row], _RUN_SCHEMA)

    return runs


_RUN_SCHEMA = pa.schema([("part", pa.int32()), *((n, pa.binary()) for n in ("shared", "rest", "docs", "at", "before", "after", "windows", "repeats"))])


def _agreed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many bytes each row of ``a`` shares with that of ``b``, from the first one on."""
    differ = np.ones((len(a), a.shape[1] + 1), dtype=bool)
    np.not_equal(a, b, out=differ[:, :-1])
    return differ.argmax(axis=1)


def judged(shared: np.ndarray, strings: np.ndarray, facts: np.ndarray) -> np.ndarray:
    """Removed spans ``(document, start, end)`` around anchors, from all places of each in sorted order.

    ``shared`` is the length of the prefix that a string shares with the one before, and a
    row of ``facts`` is ``(before, after, document, place)``.  Every LENGTH bytes around an
    anchor belong to the first document that has them.
    """
    new = shared < ANCHOR
    first, group = np.flatnonzero(new), np.cumsum(new) - 1
    before, after, doc, at = facts.T
    # Most places agree with one in the anchor's first document as far as they reach, or have no other to agree with.
    owner = np.lexsort((doc, group))[first][group]
    behind = np.minimum(_agreed(strings[:, LENGTH:], strings[owner, LENGTH:]), np.minimum(before, before[owner]))
    ahead = np.minimum(_agreed(strings[:, ANCHOR:LENGTH], strings[owner, ANCHOR:LENGTH]), np.minimum(after, after[owner]))
    later = doc > doc[owner]
    open_ = later & ((behind < before) | (ahead < after)) & (np.bincount(group)[group] > 2)
    rest = np.bincount(group, weights=open_)[group] > 0
    gone = later & (behind + ahead >= SIDE) & ~rest
    spans = np.stack([doc, at - behind, at + ANCHOR + ahead], axis=1)[gone]
    return np.concatenate([spans, _judge_each_window(shared[rest], strings[rest, LENGTH:], facts[rest])])


def _judge_each_window(shared: np.ndarray, behind: np.ndarray, facts: np.ndarray) -> np.ndarray:
    """The same by looking up the first document of every LENGTH bytes around the anchors."""
    order = np.argsort(facts[:, 2], kind="stable")
    before, after, doc, at = facts[order].T
    backwards = np.argsort(np.ascontiguousarray(behind).view(f"S{SIDE}").ravel(), kind="stable")
    known = np.append(0, _agreed(behind[backwards[1:]], behind[backwards[:-1]]))[: len(behind)]
    low, high = np.full(len(doc), SIDE + 1), np.full(len(doc), -1)
    left = np.zeros(len(doc), dtype=np.int64)
    # With j bytes before the anchor, SIDE - j follow it.
    for j in range(SIDE + 1):
        left[backwards] = np.cumsum(known < j)
        window = (np.cumsum(shared < LENGTH - j) * (len(doc) + 1) + left)[order]
        own = np.flatnonzero((before >= j) & (after >= SIDE - j))
        _, first, same = np.unique(window[own], return_index=True, return_inverse=True)
        gone = own[doc[own] > doc[own[first[same]]]]
        low[gone], high[gone] = np.minimum(low[gone], j), j
    # All of them hold the anchor, so what lies between the outermost two is covered.
    gone = high >= 0
    return np.stack([doc, at - high, at - low + LENGTH], axis=1)[gone]


def _by_anchor(strings: Iterator[tuple[int, bytes, int]]) -> Iterator[list[tuple[int, bytes, int]]]:
    """Merged strings, JUDGED or more at a time, with all places of an anchor together."""
    some: list[tuple[int, bytes, int]] = []
    for entry in strings:
        if entry[0] < ANCHOR and len(some) >= JUDGED:
            yield some
            some = []
        some.append(entry)
    if some:
        yield some


def _merge(parts: int):
    def merge(key: tuple, rows: pa.Table) -> pa.Table:
        """Merge the runs of one part and judge each anchor's neighbours."""
        runs, facts = [], [np.zeros((0, 4), dtype=np.int64)]
        windows = [np.frombuffer(x.as_py() or b"", dtype="<i8") for x in rows["windows"]]
        none = np.zeros((0, 3), dtype=np.int64)
        removed = [_loosened(x.as_py(), "<i8", 3) if x.is_valid else none for x in rows["repeats"]]
        removed.append(_judge_windows(np.concatenate(windows).reshape(-1, 5)))
        for r in rows.filter(pc.is_valid(rows["shared"])).to_pylist():
            runs.append(decoded(r["shared"], zstandard.decompress(r["rest"]), LENGTH + SIDE))
            numbers = [_loosened(r[n], k) for n, k in (("before", "u1"), ("after", "u1"), ("docs", "<i8"), ("at", "<u4"))]
            facts.append(np.stack(numbers, axis=1, dtype=np.int64, casting="unsafe"))
        unread = np.cumsum([len(f) for f in facts])[:-1]
        facts = np.concatenate(facts)
        for some in _by_anchor(merged(runs)):
            shared, strings, run = zip(*some, strict=True)
            # The strings of one run come in its order.
            order = np.argsort(run, kind="stable")
            count = np.bincount(run, minlength=len(runs))
            own = np.empty(len(run), dtype=np.int64)
            own[order] = np.arange(len(run)) + np.repeat(unread - np.cumsum(count) + count, count)
            unread = unread + count
            text = np.frombuffer(b"".join(strings), dtype=np.uint8).reshape(-1, LENGTH + SIDE)
            removed.append(judged(np.array(shared), text, facts[own]))
        removed = np.concatenate(removed)
        return pa.table(_packed(removed[:, 0], removed[:, 1:], parts))

    return merge


@contextmanager
def _exchanges_removed(spark: SparkSession) -> Iterator[None]:
    """Spark removes the files of an exchange when the query that made it ends, not some time later.

    For queries whose rows are stored: each step here exchanges as much as the texts themselves.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, "false")
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document without the bytes that a document with a smaller id already has.

    A byte goes if it lies in LENGTH bytes of UTF-8 text that also stand in a document with
    a smaller id; what is compared is the input, not what is left of it.  One row per row
    of ``docs``: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed bytes),
    ``kept`` (binary, the bytes that stay).  Null texts are empty.  Rows without an id
    are left whole and make nothing a repeat; rows that share an id count as one document.
    Other columns are not read.
    """
    narrow = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    known = narrow.where("doc_id is not null")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    anchored = known.mapInArrow(_fingerprints(parts), _FINGERPRINTS)
    with _exchanges_removed(docs.sparkSession):
        repeated = written(anchored.groupBy("part").applyInArrow(_repeated(CROWD, parts), _REPEATED), "repeated-anchors")
    most = repeated.select(F.inline("crowded")).orderBy(F.desc("places"), "anchor").limit(MAX_CROWDED)
    crowded = most.select("anchor").toPandas()["anchor"].to_numpy(np.int64).view(np.uint64)
    places = repeated.where("part is not null").groupBy("part").applyInArrow(_by_document(1), "doc_id long, places binary")
    runs = known.join(places, "doc_id").mapInArrow(_runs(parts, crowded), _RUN)
    with _exchanges_removed(docs.sparkSession):
        spans = written(runs.groupBy("part").applyInArrow(_merge(parts), _REMOVED), "repeated-spans")
    spans = spans.groupBy("part").applyInArrow(_by_document(2), "doc_id long, places binary")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for own, words, raw_spans in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                raw = (words or "").encode()
                edges = np.zeros(len(raw) + 1, dtype=np.int64)
                at = np.frombuffer(raw_spans or b"", dtype="<u4").reshape(-1, 2).astype(np.int64)
                at = at[at[:, 1] <= len(raw)]
                np.add.at(edges, at[:, 0], 1)
                np.add.at(edges, at[:, 1], -1)
                gone = np.cumsum(edges[:-1]) > 0
                kept = np.frombuffer(raw, dtype=np.uint8)[~gone].tobytes()
                n_spans = int((gone & ~np.append(False, gone[:-1])).sum()) if len(raw) else 0
                out.append({"doc_id": own, "n_bytes": len(raw), "n_removed": len(raw) - len(kept), "n_spans": n_spans, "kept": kept})
            yield pa.RecordBatch.from_pylist(out, _CUT_SCHEMA)

    rows = narrow.join(spans, "doc_id", "left")
    return rows.select("doc_id", "text", "places").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )


_CUT_SCHEMA = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())])
