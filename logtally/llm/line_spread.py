"""Removal of boilerplate lines that many sites share.

A navigation bar, a licence notice or a cookie banner stands on many sites; a
sentence that someone wrote stands on one, or on the few that copied it.  So a
line's number of distinct sites tells them apart.  Each line hash gets one
HyperLogLog sketch of its sites, which Spark merges map-side; only lines whose
estimate is close to the limit are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from logtally.llm.common import as_row, computed_once, written

# Log2 of the sketch's slots: 4096 slots have a standard error of about 1.6 %.
SKETCH_LOG_SLOTS = 12
# Estimates within this many standard errors of the limit are counted exactly.
NEAR_ERRORS = 5


def _line_hash(line: Column) -> list[Column]:
    """96 bits, so that unequal lines do not meet in tables of trillions of lines."""
    return [F.xxhash64(line).alias("_h1"), F.hash(line).alias("_h2")]


def _lines(docs: DataFrame, doc_id: str, text: str, site: str, min_chars: int) -> DataFrame:
    """One row per line that is not blank: its place, site and hash, and whether it is short."""
    split = docs.select(
        F.col(doc_id).alias("_id"),
        F.xxhash64(text).alias("_text"),
        F.col(site).cast("string").alias("_site"),
        F.posexplode(F.split(text, "\n", -1)).alias("_pos", "_line"),
    )
    line = F.trim(F.translate("_line", "\t\r\x0b\x0c", "    "))
    found = split.select("_id", "_text", "_site", "_pos", line.alias("_line")).where("_line != ''")
    short = (F.length("_line") < min_chars).alias("_short")
    return found.select("_id", "_text", "_site", "_pos", short, *_line_hash(F.col("_line")))


def boilerplate_lines(
    docs: DataFrame,
    min_sites: int = 10,
    doc_id: str = "doc_id",
    text: str = "text",
    site: str = "source",
) -> DataFrame:
    """Hashes of the lines that stand on at least ``min_sites`` distinct sites.

    Columns: ``_h1``, ``_h2`` (the line's hash) and ``_first`` (the smallest
    document id that has the line).  A null site counts as no site.
    """
    lines = _lines(docs, doc_id, text, site, 0)
    margin = max(1.0, NEAR_ERRORS * min_sites * 1.04 / 2 ** (SKETCH_LOG_SLOTS / 2))
    spread = lines.groupBy("_h1", "_h2").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("_site", F.lit(SKETCH_LOG_SLOTS))).alias("_sites"),
        F.min("_id").alias("_first"),
    )
    # Stored, so that the joins below shuffle it afresh: adaptive execution can split a hot line
    # only where both sides of a join come straight from a shuffle.
    spread = written(spread.where(F.col("_sites") >= min_sites - margin), "line-spread")
    near = spread.where(F.col("_sites") <= min_sites + margin)
    exact = (
        lines.join(near.select("_h1", "_h2"), ["_h1", "_h2"])
        .where(F.col("_site").isNotNull())
        .groupBy("_h1", "_h2", "_site")
        .agg(F.lit(1).alias("_one"))
        .groupBy("_h1", "_h2")
        .agg(F.count("*").alias("_exact"))
        .where(F.col("_exact") >= min_sites)
    )
    sure = spread.where(F.col("_sites") > min_sites + margin)
    keys = ["_h1", "_h2", "_first"]
    return written(sure.select(keys).unionByName(near.join(exact, ["_h1", "_h2"]).select(keys)), "boilerplate")


def remove_boilerplate(
    docs: DataFrame,
    min_sites: int = 10,
    min_chars: int = 20,
    doc_id: str = "doc_id",
    text: str = "text",
    site: str = "source",
) -> DataFrame:
    """The documents without the lines that ``min_sites`` or more sites share.

    Every row of ``docs`` comes back with its columns; ``text`` has lost the
    boilerplate lines, and ``n_lines`` and ``n_removed_lines`` (long) count
    them.  Input columns with those two names are replaced.

    * The document with the smallest id keeps its copy of such a line, so that
      nothing vanishes from the corpus altogether.
    * Lines are compared without white space at their ends.
    * A line under ``min_chars`` characters, such as "Read more", may be boilerplate
      or an ordinary sentence.  It goes where it stands in an unbroken run of shared
      lines of which at least one is longer.
    * A null text stays null and has no lines; an empty text has one.
    * Repeated rows are treated alike.  Rows without an id lose the line if
      any document with an id has it.
    """
    spread = boilerplate_lines(docs, min_sites, doc_id, text, site)
    lines = _lines(docs, doc_id, text, site, min_chars)
    # Neighbouring lines have the same distance from their rank among the shared lines.
    rank = F.dense_rank().over(Window.partitionBy("_id", "_text").orderBy("_pos"))
    removed = (
        lines.join(spread, ["_h1", "_h2"])
        .withColumn("_run", F.col("_pos") - rank)
        .groupBy("_id", "_text", "_run")
        .agg(
            F.collect_set(F.when(~F.col("_id").eqNullSafe(F.col("_first")), F.col("_pos"))).alias("_cut"),
            F.min("_short").alias("_all_short"),
        )
        .where("not _all_short and size(_cut) > 0")
        .groupBy("_id", "_text")
        .agg(F.array_sort(F.flatten(F.collect_list("_cut"))).alias("_cut"))
    )
    rows = docs.select(
        as_row(docs, text, "n_lines", "n_removed_lines"),
        F.col(text).alias("_own_text"),
        F.xxhash64(text).alias("_own_hash"),
        F.col(doc_id).alias("_own_id"),
    )
    joined = rows.join(
        removed,
        F.col("_own_id").eqNullSafe(F.col("_id")) & (F.col("_own_hash") == F.col("_text")),
        "left",
    ).select("_row", "_own_text", "_cut")
    joined = joined.withColumn("_all", F.split("_own_text", "\n", -1))
    joined = computed_once(joined)
    # The kept lines are the runs between two removed ones; each run is copied once.
    edges = F.concat(F.array(F.lit(-1)), F.col("_cut"), F.array(F.size("_all")))
    runs = F.zip_with(
        F.slice(edges, 1, F.size("_cut") + 1),
        F.slice(edges, 2, F.size("_cut") + 1),
        lambda a, b: F.slice(F.col("_all"), a + 2, b - a - 1),
    )
    kept = F.when(F.col("_cut").isNull(), F.col("_own_text")).otherwise(F.array_join(F.flatten(runs), "\n"))
    own = [c for c in docs.columns if c.lower() not in ("n_lines", "n_removed_lines")]
    return joined.select(
        *[kept.alias(c) if c.lower() == text.lower() else F.col("_row")[c].alias(c) for c in own],
        F.when(F.col("_own_text").isNull(), 0).otherwise(F.size("_all")).cast("long").alias("n_lines"),
        F.coalesce(F.size("_cut"), F.lit(0)).cast("long").alias("n_removed_lines"),
    )
