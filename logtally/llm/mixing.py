"""Mixing sources to target weights.

Temperature mixing raises each source's share of the tokens to an exponent between
0 (all sources alike) and 1 (as they are) and normalises the results to weights.  The
exponent comes from what the caller wants to reach: an entropy of the mix, or a
limit on how often the scarcest source is repeated.  The weights become token
budgets, and each budget is spent by reading the source's documents in shuffled
blocks, pass after pass.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from logtally.llm.common import as_row, written

# Bytes of text per token, for callers that have no token counts.
BYTES_PER_TOKEN = 4
# Exponents tried in one pass over the sources, and passes: each narrows the bracket 32-fold.
GRID = 32
PASSES = 6


def estimated_tokens(text: Column | str) -> Column:
    return F.ceil(F.coalesce(F.octet_length(text), F.lit(0)) / BYTES_PER_TOKEN).cast("long")


def _exponent(totals: DataFrame, entropy: float | None, max_repeats: float | None) -> float:
    """The exponent nearest 1 or 0 that meets the target, by repeated sectioning of [0, 1].

    Entropy falls as the exponent rises, and so do the repeats.  Where no
    exponent reaches the target, the end of the range that comes nearest is taken.
    """
    shares = totals.where("_tokens > 0").select(
        F.log(F.col("_tokens") / F.sum("_tokens").over(Window.partitionBy())).alias("_log")
    )
    low, high = 0.0, 1.0
    for _ in range(PASSES):
        step = (high - low) / GRID
        tried = F.explode(F.sequence(F.lit(0), F.lit(GRID))).alias("_k")
        powers = shares.select("_log", tried).withColumn("_a", F.lit(low) + F.col("_k") * step)
        scaled = F.exp(F.col("_a") * F.col("_log"))
        by = powers.groupBy("_k").agg(
            F.sum(scaled).alias("_z"),
            F.sum(scaled * F.col("_a") * F.col("_log")).alias("_e"),
            F.exp((F.first("_a") - 1) * (F.min("_log") - F.max("_log"))).alias("_repeats"),
        )
        if entropy is not None:
            # The largest exponent whose mix is still as varied as wanted.
            fits = F.log("_z") - F.col("_e") / F.col("_z") >= entropy
            k = by.where(fits).agg(F.max("_k")).first()[0]
            k = 0 if k is None else k
            low, high = low + k * step, low + min(k + 1, GRID) * step
        else:
            # The smallest exponent that keeps to the limit.
            k = by.where(F.col("_repeats") <= max_repeats).agg(F.min("_k")).first()[0]
            k = GRID if k is None else k
            low, high = low + max(k - 1, 0) * step, low + k * step
    return low if entropy is not None else high


def source_weights(
    docs: DataFrame,
    entropy: float | None = None,
    max_repeats: float | None = None,
    budget: int | None = None,
    source: str = "source",
    tokens: Column | None = None,
) -> DataFrame:
    """One row per source: ``source``, ``tokens``, ``weight``, ``budget`` and ``exponent``.

    Give either ``entropy`` (in nats; the mix is at least as varied) or
    ``max_repeats`` (the source read most often is read at most so many times as
    often as the one read least).  Without a ``budget`` in tokens the mix is the
    smallest in which every source is read once or more.  A null source is a
    source of its own; sources without tokens have weight 0.
    """
    if (entropy is None) == (max_repeats is None):
        raise ValueError("give either entropy or max_repeats")
    if max_repeats is not None and max_repeats < 1:
        raise ValueError("max_repeats must be 1 or more")
    count = estimated_tokens("text") if tokens is None else tokens
    totals = written(
        docs.groupBy(F.col(source).alias("_source")).agg(F.sum(count).alias("_tokens")), "source-tokens"
    )
    exponent = _exponent(totals, entropy, max_repeats)
    everywhere = Window.partitionBy()
    power = F.when(F.col("_tokens") > 0, F.exp(exponent * F.log("_tokens"))).otherwise(0.0)
    weighed = totals.withColumn("_power", power).withColumn(
        "_weight", F.coalesce(F.try_divide("_power", F.sum("_power").over(everywhere)), F.lit(0.0))
    )
    once = F.max(F.try_divide("_tokens", "_weight")).over(everywhere)
    total = F.coalesce(once, F.lit(0.0)) if budget is None else F.lit(float(budget))
    return weighed.select(
        F.col("_source").alias("source"),
        F.col("_tokens").alias("tokens"),
        F.col("_weight").alias("weight"),
        F.round(F.col("_weight") * total).cast("long").alias("budget"),
        F.lit(exponent).alias("exponent"),
    )


def mix_sources(
    docs: DataFrame,
    entropy: float | None = None,
    max_repeats: float | None = None,
    budget: int | None = None,
    block_tokens: int = 1 << 20,
    seed: int = 0,
    doc_id: str = "doc_id",
    source: str = "source",
    tokens: Column | None = None,
) -> DataFrame:
    """The documents as often as their source's weight asks for, each source spread over the whole mix.

    Each source's documents are dealt into blocks of about ``block_tokens``.  One
    pass over the source is a permutation of its blocks, another one for each pass; a
    budget of 2.4 passes gives two whole passes and the first blocks of a third, the
    last of them only as far as the budget goes.  What is taken misses the budget by
    less than one document and its repeated rows.

    Every row of the result is a row of ``docs`` with ``mix_pass`` (int, from 0),
    ``mix_block`` (long, the block's place in that pass) and ``mix_order`` (double, how
    much of the source's budget is spent before the row).  Sorted by ``mix_order``, any
    long stretch of the mix has each source at about its weight.  Input columns with
    those names are replaced.  Documents without tokens cost nothing and take part in
    the first pass only.  Repeated rows are documents of their own.
    """
    count = estimated_tokens("text") if tokens is None else tokens
    weights = source_weights(docs, entropy, max_repeats, budget, source, count)
    weights = written(
        weights.select(
            F.xxhash64("source", F.col("source").isNull()).alias("_source"),
            F.col("tokens").alias("_total"),
            F.col("budget").alias("_budget"),
            (F.floor(F.col("tokens") / block_tokens) + 1).alias("_blocks"),
        ),
        "source-budgets",
    )
    rows = docs.select(
        as_row(docs, "mix_pass", "mix_block", "mix_order"),
        count.alias("_n"),
        F.xxhash64(F.lit(seed), F.col(doc_id)).alias("_place"),
        F.xxhash64(F.col(source), F.col(source).isNull()).alias("_source"),
    )
    rows = rows.join(weights, "_source").withColumn("_block", F.pmod("_place", F.col("_blocks")))

    sizes = rows.groupBy("_source", "_block").agg(
        F.sum("_n").alias("_size"), F.first("_budget").alias("_budget"), F.first("_total").alias("_total")
    )
    passes = F.expr("case when _total > 0 then greatest((_budget + _total - 1) div _total, 1) else 1 end")
    sizes = sizes.select("*", F.explode(F.sequence(F.lit(0), (passes - 1).cast("int"))).alias("mix_pass"))
    shuffled = Window.partitionBy("_source", "mix_pass").orderBy(F.xxhash64(F.lit(seed + 1), "mix_pass", "_block"), "_block")
    ends = F.sum("_size").over(shuffled.rowsBetween(Window.unboundedPreceding, 0))
    spent = F.col("mix_pass") * F.col("_total") + ends - F.col("_size")
    blocks = written(
        sizes.select(
            F.col("_source").alias("_of"),
            F.col("_block").alias("_nth"),
            "mix_pass",
            (F.row_number().over(shuffled) - 1).cast("long").alias("mix_block"),
            spent.alias("_spent"),
            (F.col("_budget") - spent).alias("_left"),
            "_size",
        ),
        "mix-blocks",
    )
    # The row's place in its block, another one for each pass, from 0 to 1.
    at = F.shiftrightunsigned(F.xxhash64("mix_pass", "_place"), 11) / F.lit(2.0**53)
    in_block = (F.col("_source") == F.col("_of")) & (F.col("_block") == F.col("_nth"))
    # The budget ends within one block per source; a running sum over that block alone finds where.
    cut = rows.select("_source", "_block", "_n", "_place").join(blocks.where("_left > 0 and _left < _size"), in_block)
    taken = F.sum("_n").over(Window.partitionBy("_of", "_nth", "mix_pass").orderBy("_at"))
    cut = cut.withColumn("_at", at).withColumn("_taken", taken).where("_taken <= _left")
    cut = cut.groupBy("_of", "_nth", "mix_pass").agg(F.max("_at").alias("_last"))
    until = F.when(F.col("_left") >= F.col("_size"), 1.0).otherwise(F.coalesce("_last", F.lit(-1.0)))
    blocks = written(
        blocks.join(cut, ["_of", "_nth", "mix_pass"], "left").withColumn("_until", until).drop("_left", "_last"), "mix-plan"
    )
    placed = rows.join(blocks, in_block).withColumn("_at", at)
    kept = placed.where("if(_n > 0, _at <= _until, mix_pass = 0)")
    order = F.coalesce(F.try_divide(F.col("_spent") + F.col("_at") * F.col("_size"), F.col("_budget")), F.col("_at"))
    return kept.select("_row.*", "mix_pass", "mix_block", order.alias("mix_order"))


def mix_entropy(weights: list[float]) -> float:
    """Entropy of a mix in nats, to derive a target from weights one has in mind."""
    total = sum(weights)
    return -sum(w / total * math.log(w / total) for w in weights if w > 0)
