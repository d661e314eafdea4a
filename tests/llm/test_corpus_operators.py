"""Each training-data operator against a plain computation of its result, on small rows made here."""

from __future__ import annotations

import cProfile
import os
import time
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from logtally.llm import jaccard_join, line_spread, mixing, packing, quality_rules, sharding, suffix_dedup, toxicity, va_search, web_archive

DOCS = "doc_id long, text string, source string, extra array<int>"
WORDS = [f"w{i}" for i in range(400)]


def _text(rng, n: int) -> str:
    return " ".join(rng.choice(WORDS, n))


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: random ones, near copies, exact copies, repeated rows, nulls and empties."""
    rng = np.random.default_rng(5)
    out = [(i, _text(rng, int(rng.integers(1, 120))), f"s{i % 7}", None) for i in range(60)]
    base = _text(rng, 150).split()
    for i in range(60, 100):
        words = list(base)
        for at in rng.integers(0, len(words), int(rng.integers(0, 4))):
            words[at] = "changed"
        out.append((i, " ".join(words), "s0", [i]))
    out += [(100, None, None, None), (101, "", "s1", None), (102, " \n ", "s1", None), (None, "w1 w2", "s1", None)]
    return out + [(103, _text(rng, 9000), "s2", None), out[3], out[3]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(5).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def test_similar_documents(docs, none, rows):
    def shingles(text):
        words = (text or "").split()
        return {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()

    sets = {i: shingles(t) for i, t, *_ in rows if i is not None}
    parent = {i: i for i in sets}

    def root(i):
        return i if parent[i] == i else root(parent[i])

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    got = jaccard_join.similar_documents(docs, 4, 85).collect()
    assert len(got) == len(rows)
    assert all(r.component_id == root(r.doc_id) for r in got if r.doc_id is not None)
    assert all(r.n_shingles == len(sets[r.doc_id]) for r in got if r.doc_id is not None)
    assert jaccard_join.similar_documents(none).count() == 0


@pytest.mark.parametrize("spread", [1, 1 << 16])
def test_sets_are_compared_in_bounded_units(spark, monkeypatch, spread):
    """Chained crowds, a family of near copies and a few very long texts, all as made-up signatures.

    Signatures are counted in one bucket, or in one each, where crowds are only found while they are grouped.
    """
    monkeypatch.setattr(jaccard_join, "GROUP", 16)
    monkeypatch.setattr(jaccard_join, "GROUP_SHINGLES", 4000)
    sets = [(i, 10, [i // 100, i // 100 + 1] if i % 100 == 99 else [i // 100]) for i in range(9000)]
    sets += [(10_000 + i, 10, list(range(5000, 5040))) for i in range(60)] + [(20_000 + i, 1000, [6000]) for i in range(12)]
    sets = [(key, size, [s * spread for s in signatures]) for key, size, signatures in sets]
    signed = spark.createDataFrame(sets, "key long, n_shingles long, signatures array<long>")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 70)
    classes = signed.select("key", "n_shingles")
    size, units, where = {k: n for k, n, _ in sets}, defaultdict(set), defaultdict(set)
    compared = jaccard_join._comparisons(signed, classes).collect()
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    for r in compared:
        units[r.unit].add(r.key)
        where[r.key].add(r.unit)
    assert max(map(len, units.values())) <= 40 and max(sum(size[k] for k in u) for u in units.values()) <= 10_000
    sharing = defaultdict(list)
    for key, _, signatures in sets:
        for s in signatures:
            sharing[s].append(key)
    assert all(where[a] & where[b] for keys in sharing.values() for a in keys for b in keys if a < b)


def test_summaries_lose_no_link():
    """Sets that differ a little more or less than the limit, of all sizes."""
    rng = np.random.default_rng(8)
    for percent in (50, 80, 85):
        sets = []
        for n in (1, 2, 3, 7, 40, 90, 181, 182, 700):
            base = rng.integers(0, 2**64, n, dtype=np.uint64)
            for lost in (0, n // 12, n // 6, n // 4, n // 2):
                sets.append(np.unique(np.append(base[lost:], rng.integers(0, 2**64, lost // 2, dtype=np.uint64))))
        got = jaccard_join.may_link([jaccard_join.summary(x) for x in sets], [len(x) for x in sets], percent)
        for i, x in enumerate(sets):
            shared = [(len(np.intersect1d(x, y)), len(np.union1d(x, y))) for j, y in enumerate(sets) if j != i]
            assert got[i] or not any(100 * a >= percent * b for a, b in shared)
        strangers = [np.sort(rng.integers(0, 2**64, n, dtype=np.uint64)) for n in range(100, 160)]
        assert not jaccard_join.may_link([jaccard_join.summary(x) for x in strangers], list(map(len, strangers)), 80).any()


def test_texts_are_sent_smaller_than_their_shingles():
    text = _text(np.random.default_rng(9), 400).replace("w1", "W\u00c91") + " \x00 \n end"
    sent, found = jaccard_join.packed(text), jaccard_join.shingles(text, 4)
    assert np.array_equal(jaccard_join.shingles(jaccard_join.unpacked(sent), 4), found)
    assert 2 * len(sent) < found.nbytes


def test_one_row_of_each_component_stays(spark):
    """Made-up rows that share ids: copies with one id, and unrelated texts with one id."""
    rng = np.random.default_rng(7)
    a, b, c = (_text(rng, 80) for _ in range(3))
    rows = [(1, a), (1, a), (2, b), (3, a + " end"), (3, c), (4, b), (5, ""), (5, ""), (6, None), (None, a)]
    docs = spark.createDataFrame([(i, t, None, [k]) for k, (i, t) in enumerate(rows)], DOCS).repartition(3)
    got = Counter((r.doc_id, r.text) for r in jaccard_join.keep_one_of_each(docs).collect())
    assert got == Counter([(1, a), (2, b), (3, c), (5, ""), (5, ""), (6, None), (None, a)])


def _check_removal(docs, rows):
    texts = {i: (t or "").encode() for i, t, *_ in rows if i is not None}
    first: dict[bytes, int] = {}
    for i in sorted(texts):
        for p in range(len(texts[i]) - 49):
            first.setdefault(texts[i][p : p + 50], i)
    for r in suffix_dedup.remove_repeats(docs).where("doc_id is not null").collect():
        raw = texts[r.doc_id]
        gone = np.zeros(len(raw), dtype=bool)
        for p in range(len(raw) - 49):
            gone[p : p + 50] |= first[raw[p : p + 50]] < r.doc_id
        assert bytes(r.kept) == bytes(b for b, g in zip(raw, gone, strict=True) if not g)


def test_remove_repeats(docs, none, rows):
    _check_removal(docs, rows)
    assert suffix_dedup.remove_repeats(none).count() == 0


def test_a_rule_of_dashes_does_not_fill_one_group(spark, monkeypatch):
    """Made-up texts around a rule; next to it, they differ in each document."""
    rng = np.random.default_rng(6)
    rows = [(i, f"{_text(rng, 12)}\n{'-' * int(rng.integers(45, 110))}\n{_text(rng, 12)}", None, None) for i in range(200)]
    merge_parts = suffix_dedup._merge

    def bounded(parts):
        merge = merge_parts(parts)

        def checked(key, runs):
            assert sum(len(suffix_dedup._loosened(at.as_py(), "<u4")) for at in runs["at"] if at.is_valid) < 1000
            return merge(key, runs)

        return checked

    monkeypatch.setattr(suffix_dedup, "CROWD", 50, raising=False)
    monkeypatch.setattr(suffix_dedup, "_merge", bounded)
    _check_removal(spark.createDataFrame(rows, DOCS).repartition(5), rows)


def test_merge_of_front_coded_runs():
    rng = np.random.default_rng(1)
    runs = [sorted(bytes(rng.integers(0, 3, 12, dtype=np.uint8)) for _ in range(rng.integers(0, 40))) for _ in range(7)]
    rows = [np.frombuffer(b"".join(r), dtype=np.uint8).reshape(-1, 12) for r in runs]
    coded = [suffix_dedup.decoded(*suffix_dedup.front_coded(r), 12) for r in rows]
    assert [s for _, s, _ in suffix_dedup.merged(coded)] == sorted(s for r in runs for s in r)


def test_merging_takes_few_steps_for_each_string(monkeypatch):
    """Made-up texts of a few phrases, so that an anchor stands in many documents between different words."""
    monkeypatch.setattr(suffix_dedup, "JUDGED", 300, raising=False)
    rng = np.random.default_rng(12)
    phrases = [_text(rng, 9) for _ in range(12)] + ["\0" * 30, "a\0b", "end"]
    texts = ["\0".join(rng.choice(phrases, int(rng.integers(1, 9)))).encode() for _ in range(400)]
    runs = []
    for low in range(0, len(texts), 25):
        own = texts[low : low + 25]
        places = [suffix_dedup.anchors(t, np.array([len(t)]))[0].astype("<u4").tobytes() for t in own]
        batch = pa.RecordBatch.from_arrays([pa.array(range(low, low + 25)), pa.array([t.decode() for t in own]), pa.array(places)], ["doc_id", "text", "places"])
        runs += suffix_dedup._runs(1, np.zeros(0, dtype=np.uint64))(iter([batch]))
    runs = pa.Table.from_batches(runs)
    profile = cProfile.Profile()
    found = profile.runcall(suffix_dedup._merge(1), (pa.scalar(0),), runs)
    n_strings = sum(len(r.as_py()) for r in runs["shared"] if r.is_valid)
    assert n_strings > 3000 and sum(entry.callcount for entry in profile.getstats()) < 25 * n_strings

    spans = {r["doc_id"]: np.frombuffer(r["places"], dtype="<u4").reshape(-1, 2) for r in suffix_dedup._by_document(2)((), found).to_pylist()}
    seen: set[bytes] = set()
    for i, text in enumerate(texts):
        windows = [text[p : p + 50] for p in range(len(text) - 49)]
        gone = {q for p, w in enumerate(windows) if w in seen for q in range(p, p + 50)}
        assert gone == {q for a, b in spans.get(i, ()) for q in range(a, b)}
        seen.update(windows)


def test_stored_steps_leave_no_exchange_on_disk(spark, rows):
    folders = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
    exchanged = lambda: {f for d in folders for f in Path(d).rglob("shuffle_*.data")}
    docs, before = spark.createDataFrame(rows, DOCS), exchanged()
    suffix_dedup.remove_repeats(docs)
    until = time.monotonic() + 20
    while exchanged() - before and time.monotonic() < until:
        time.sleep(0.2)
    assert not exchanged() - before


def test_boilerplate_lines(spark, none):
    bar = "Home | About us | Contact | Imprint"
    rows = [(i, f"{bar}\nown text of {i}\n{bar}", f"s{i % 12}", None) for i in range(24)]
    rows += [(50 + i, f"quoted on a few sites only\n{i}", f"s{i}", None) for i in range(9)] + [(99, None, None, None)]
    got = {r.doc_id: r for r in line_spread.remove_boilerplate(spark.createDataFrame(rows, DOCS)).collect()}
    assert got[0].text == rows[0][1] and got[0].n_removed_lines == 0
    assert all(got[i].text == f"own text of {i}" and got[i].n_removed_lines == 2 for i in range(1, 24))
    assert all(got[50 + i].n_removed_lines == 0 for i in range(9)) and got[99].text is None
    assert line_spread.remove_boilerplate(none).count() == 0


def test_mixing_meets_budgets(spark, none):
    rows = [(i, "x" * 40, "big" if i % 10 else "small", None) for i in range(1000)] + [(2000, None, None, None)]
    docs = spark.createDataFrame(rows, DOCS)
    mixed = mixing.mix_sources(docs, max_repeats=3.0, block_tokens=200)
    count = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert count["big"] == 900 and abs(count["small"] - 300) <= 1 and count[None] == 1
    assert mixed.select("doc_id").distinct().count() == 1001
    assert mixing.mix_sources(none, max_repeats=2.0).count() == 0
    even = mixing.source_weights(docs, entropy=mixing.mix_entropy([1, 1]) - 1e-6).where("tokens > 0")
    assert all(abs(r.weight - 0.5) < 0.01 for r in even.collect())


def test_short_lines_go_with_the_boilerplate_around_them(spark):
    """Made-up pages: the same two words stand in a menu, and between own lines."""
    menu = "Subscribe to our weekly letter\nRead more\nLog in"
    rows = [(i, f"{menu}\nown text of {i}\n Read more\nmore of {i}\n\nLog in", f"s{i % 12}", None) for i in range(24)]
    got = {r.doc_id: r for r in line_spread.remove_boilerplate(spark.createDataFrame(rows, DOCS)).collect()}
    assert got[0].text == rows[0][1]
    assert all(got[i].text == f"own text of {i}\n Read more\nmore of {i}\n\nLog in" for i in range(1, 24))
    assert all(got[i].n_removed_lines == 3 and got[i].n_lines == 8 for i in range(1, 24))


def test_every_stretch_of_the_mix_has_each_source_at_its_weight(spark):
    """Made-up sources; the small one is read about five times."""
    source = lambda i: "big" if i % 20 else "small"
    rows = [(i, "x" * (20 + i % 50), source(i), None) for i in range(8000)] * 2 + [(9000, "", "small", None)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, DOCS), max_repeats=5.0, block_tokens=1500).toPandas()
    mixed = mixed.sort_values("mix_order", ignore_index=True)
    assert (mixed["doc_id"] == 9000).sum() == 1 and 0 <= mixed["mix_order"].min() and mixed["mix_order"].max() < 1.01
    small = mixed["source"] == "small"
    for tenth in np.array_split(small.to_numpy(), 10):
        assert abs(tenth.mean() - small.mean()) < 0.04
    passes = [list(dict.fromkeys(own["mix_block"] * 10**6 + own["doc_id"])) for _, own in mixed[small].groupby("mix_pass")]
    assert len(passes) >= 5 and passes[0][:20] != passes[1][:20]
    # A plain count of what each pass may take.
    tokens = (mixed["text"].str.len() + 3) // 4
    once = {n: sum(2 * ((20 + i % 50 + 3) // 4) for i in range(8000) if source(i) == n) for n in ("big", "small")}
    assert tokens[~small].sum() == once["big"] and abs(tokens[small].sum() - 5 * once["small"]) <= 2 * 18


def test_columns_with_the_operators_own_names_stay(spark):
    names = ["_id", "_n", "_run", "_n_words", "_row", "_text", "_hash", "_place", "_source", "_order"]
    rng = np.random.default_rng(9)
    rows = [(i, _text(rng, 70), f"s{i % 3}", *[100 * i + k for k in range(len(names))]) for i in range(40)]
    rows.append((40, rows[3][1], "s1", *range(len(names))))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, " + ", ".join(f"{n} long" for n in names))
    whole = sorted(rows)
    for result in (
        line_spread.remove_boilerplate(docs),
        mixing.mix_sources(docs, max_repeats=1e9, entropy=None),
        quality_rules.keep_good(docs, []),
        sharding.assign_shards(docs, "doc_id", 6),
    ):
        own = result.select(docs.columns)
        assert sorted(set(map(tuple, own.collect()))) == whole
    assert sorted(map(tuple, jaccard_join.keep_one_of_each(docs).select(docs.columns).collect())) == whole[:-1]


def test_packing_keeps_every_token(docs, none, rows):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoder, reference = packing.load_encoder(path), Tokenizer.from_file(path)
    for text in ["", " a  b", "a\n \nb", "x<|endoftext|>y", "don't 12\t\tq\r\n z ", "é 日本 語 123abc"]:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == reference.encode(text, add_special_tokens=False).ids
    pieces = packing.pack_documents(docs, path, size=128).collect()
    whole, used = defaultdict(int), defaultdict(list)
    for p in pieces:
        whole[p.doc_id] += p.length
        used[p.sequence_id].append((p.offset, p.length))
        assert len(p.ids) == 4 * p.length
    copies = Counter(i for i, *_ in rows)
    expected = {i: copies[i] * (len(reference.encode(t or "").ids) + 1) for i, t, *_ in rows}
    assert whole == expected
    for spans in used.values():
        ends = [0, *(o + n for o, n in sorted(spans))]
        assert [o for o, _ in sorted(spans)] == ends[:-1] and ends[-1] <= 128
    assert packing.pack_documents(none, path).count() == 0


def test_shards(docs, none):
    placed = sharding.assign_shards(docs, "doc_id", 6, order=["doc_id", "source"]).collect()
    assert all(r.grown_shard in (r.shard, 6) for r in placed)
    for shard in {r.shard for r in placed}:
        slots = sorted(r.slot for r in placed if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert sharding.assign_shards(none, "doc_id", 6).count() == 0


def test_shards_follow_a_plain_jump_hash(spark):
    keys, shards = 3000, 12
    table = spark.range(keys).selectExpr("id", f"transform(sequence(0L, {shards}L), j -> xxhash64(id, j)) as draws")
    draws = {r.id: [((d % 2**64 >> 11) + 1) / 2**53 for d in r.draws] for r in table.collect()}

    def walk(key: int, count: int) -> int:
        at = after = 0
        while after < count:
            at = after
            after = int((at + 1) / draws[key][at])
        return at

    placed = sharding.assign_shards(spark.range(keys).toDF("doc_id"), "doc_id", shards).collect()
    assert all((r.shard, r.grown_shard) == (walk(r.doc_id, shards), walk(r.doc_id, shards + 1)) for r in placed)
    sizes = Counter(r.shard for r in placed)
    assert len(sizes) == shards and max(sizes.values()) < 1.4 * keys / shards and min(sizes.values()) > 0.6 * keys / shards


def test_quality_rules_on_held_out_texts(spark, none):
    rng = np.random.default_rng(2)
    bad = lambda i: i % 4 == 0
    rows = [(i, _text(rng, 90).replace(" ", " | ") if bad(i) else _text(rng, 90), None, None) for i in range(600)]
    docs = spark.createDataFrame(rows, DOCS)
    labels = spark.createDataFrame([(i, int(not bad(i))) for i in range(300)] + [(None, 1), (5, None)], "doc_id long, quality int")
    rules = quality_rules.rules_from_labels(docs, labels)
    verdicts = {r.doc_id: r.kept for r in quality_rules.judge_documents(docs, rules).collect()}
    assert verdicts == {i: not bad(i) for i in range(600)}
    assert quality_rules.keep_good(docs, rules).count() == 450 and quality_rules.keep_good(none, rules).count() == 0
    assert quality_rules.count_text("a b c a b c\nx #\nx #\n") == (10, 10, 2, 1, 6, 0, 0, 0)


def test_toxicity_on_held_out_texts(spark, none):
    """The insult is made up, and so are the labels."""
    rng = np.random.default_rng(3)
    rows = [(i, _text(rng, 40) + (" zorkhead" if i % 3 == 0 else ""), None, None) for i in range(900)] + [(1000, None, None, None)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(450)], "doc_id long, toxic int")
    docs = spark.createDataFrame(rows, DOCS)
    model = toxicity.train_on_labels(docs, labels)
    got = {r.doc_id: r.predicted for r in toxicity.score_toxicity(docs, model).collect()}
    assert sum(got[i] == (i % 3 == 0) for i in range(450, 900)) > 440 and got[1000] == 0
    assert toxicity.score_toxicity(none, model).count() == 0


def test_toxicity_of_two_words_together(spark):
    """Made-up words: an insult or a group alone is harmless, both together are not."""
    rng = np.random.default_rng(12)
    words = {0: "", 1: " zorkhead", 2: " blenfolk", 3: " zorkhead blenfolk"}
    docs = spark.createDataFrame([(i, _text(rng, 20) + words[i % 4], None, None) for i in range(2400)], DOCS)
    labels = spark.createDataFrame([(i, int(i % 4 == 3)) for i in range(1600)], "doc_id long, toxic int")
    got = toxicity.score_toxicity(docs, toxicity.train_on_labels(docs, labels)).where("doc_id >= 1600").collect()
    assert sum(r.predicted == int(r.doc_id % 4 == 3) for r in got) > 780


def test_few_or_unexplained_labels_score_every_text(spark):
    """Made-up labels that no word explains, and only a few of them."""
    docs = spark.createDataFrame([(i, f"same words here {i % 2}", None, None) for i in range(8)], DOCS)
    for labels in ([(i, i // 4 % 2) for i in range(8)], [(0, 1)], [(0, None)]):
        model = toxicity.train_on_labels(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
        assert all(0 <= r.score <= 1 for r in toxicity.score_toxicity(docs, model).collect())


def test_word_beginnings_are_as_long_in_every_script():
    """The first word is a made-up insult; the last only shares two letters with it."""
    insult, inflected, other = (set(toxicity.word_terms(w.encode())) for w in ("зоркунец", "зоркунами", "зонтики"))
    assert len(insult & inflected) == 3 and not insult & other


def test_nearest_vectors(spark):
    rng = np.random.default_rng(4)
    rows = [(i, rng.normal(0, 0.2, 8).tolist()) for i in range(300)]
    odd = [(300, None), (301, [None] * 8), (302, [float("nan")] * 8), (303, []), (350, [1.0])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").repartition(3)
    x = np.floor(256 * np.array([v for _, v in rows], dtype=np.float32).astype(float)).astype(int)
    expected = []
    for q in range(0, 300, 50):
        order = [i for i in np.lexsort((np.arange(300), -(x @ x[q]))) if i != q][:5]
        expected += [(q, k, i, int(x[i] @ x[q])) for k, i in enumerate(order, 1)]
    got = va_search.nearest(vectors, vectors.where("vec_id % 50 = 0"))
    assert sorted(map(tuple, got.collect())) == expected
    assert va_search.nearest(vectors.limit(0), vectors.limit(0)).count() == 0


def test_revisits_name_their_profile():
    page = {"page_id": 1, "url": "u", "html": "x", "refers_to": 2}
    assert b"\r\nWARC-Profile: http" in web_archive._record(page, "2020-01-01T00:00:00Z")
    assert b"WARC-Profile" not in web_archive._record(page | {"refers_to": None}, "2020-01-01T00:00:00Z")


def test_web_archives_round_trip(spark, scratch):
    long = "<p>é</p>" * 200
    rows = [(1, "http://a/ b", long), (2, None, long), (3, "u", None), (4, "u", "short"), (5, "u", "short"), (9, "u\nv", long)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2)
    archives = web_archive.write_archives(pages, scratch)
    got = {r.page_id: r for r in web_archive.read_records(web_archive.record_places(archives, scratch), scratch).collect()}
    assert {i: r.refers_to for i, r in got.items()} == {1: 9, 2: 9, 3: None, 4: None, 5: None, 9: None}
    assert all(got[i].url == u and got[i].payload_bytes == len((h or "").encode()) for i, u, h in rows)
    assert got[9].html == long and got[3].html == "" and got[1].html is None
    assert got[1].record_type == "revisit" and got[9].record_type == "response"
