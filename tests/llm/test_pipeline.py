"""The corpus pipeline, stage by stage, on small made-up documents."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long, _n long, _id string"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up documents with copies, a line that all sites share, nulls, empties and repeated rows."""
    rng = np.random.default_rng(11)
    bar = "Home | About this site | Contact us | Imprint"
    texts = [" ".join(f"w{k}" for k in rng.integers(0, 3000, 90)) for _ in range(60)]
    rows = [(i, f"{bar}\n{t}", "en", f"s{i % 12}", 7, i, "x") for i, t in enumerate(texts)]
    rows += [(100 + i, f"{texts[i]} more", None, "s0", None, None, None) for i in range(20)]
    rows += [(200, None, None, None, None, None, None), (201, "", "en", "s1", 0, 0, ""), (None, texts[0], None, None, 1, 1, "")]
    path = tmp_path_factory.mktemp("tables")
    spark.createDataFrame([*rows, rows[5]], DOCS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, 1) for i in range(30)] + [(200, 0), (None, 0), (3, None)], "doc_id long, quality int").write.parquet(
        f"{path}/labels.parquet"
    )
    return str(path)


def test_stages(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, folder)
        assert out.columns == docs.columns
        docs = corpus_pipeline.written(out, "stage")
        ids[name] = Counter(r.doc_id for r in docs.collect())
    clean = [*range(60), None]
    # Texts without words are no documents to learn from; all others pass.
    assert ids["quality rules"] == Counter([*clean, 5, *range(100, 120)])
    assert ids["line dedup"] == ids["quality rules"]
    assert ids["near duplicates"] == Counter(clean)
    assert set(ids["source mixing"]) == set(clean)
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert "Imprint" in texts[0] and not any("Imprint" in texts[i] for i in range(1, 60))
    tokens = corpus_pipeline.packing(spark, docs, folder).groupBy("sequence_id").sum("length").collect()
    assert tokens and all(r[1] <= 1024 for r in tokens)


def test_no_documents(spark, folder):
    none = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, folder).count() == 0
