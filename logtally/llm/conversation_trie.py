"""The prefix trie of conversations, with totals for every subtree.

Conversations that begin with the same turns share the nodes of those turns.  A node is
named by its depth and the smallest conversation in it, and subtree totals are rolled up in
bands of a fixed height: a node adds its own values to its ancestors within its band
alone.  The roots of the bands form a trie that is lower by that factor and is rolled up the
same way; their completed totals are then added to the nodes of the band above.  So
a node of depth d is copied a bounded number of times, in log d rounds.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from logtally.llm.common import written

# Depths in a band.
BAND = 32
# Conversation ids that are joined to one text before a node's digest reads them.
_IDS_TOGETHER = 1024
_WORD = r"[^\x20\x09-\x0D]+"


def _sum(name: str) -> Column:
    return F.sum(name).alias(name)


def _prefixes(turns: DataFrame, of: Column, order: Column, role: Column, text: Column) -> DataFrame:
    """One row per turn: ``conv_id, depth, a, b, words, ends``; (a, b) stands for all turns up to it.

    The turns are sorted by range, so that a very long conversation is spread over
    tasks.  Positions and digests of such a split conversation continue from its earlier
    parts, which are as few as the tasks are.  A prefix's digest joins 128 bits of each
    turn, made from its place and its content, by exclusive or.
    """
    role, text = F.coalesce(role.cast("string"), F.lit("")), F.coalesce(text.cast("string"), F.lit(""))
    narrow = turns.select(
        of.alias("conv_id"),
        order.alias("turn"),
        F.xxhash64(role, text).alias("a"),
        F.xxhash64(F.lit(1), role, text).alias("b"),
        F.regexp_count(text, F.lit(_WORD)).cast("bigint").alias("words"),
    ).where("conv_id is not null")
    keys = ["conv_id", "turn", "a", "b"]
    rows = written(
        narrow.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .select(
            "conv_id", "a", "b", "words",
            F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("place"),
        ),
        "sorted-turns",
    )
    parts = Window.partitionBy("conv_id").orderBy("part")
    earlier = parts.rowsBetween(Window.unboundedPreceding, -1)
    here = Window.partitionBy("conv_id", "part").orderBy("place")
    so_far = here.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # At most two rows for each task's part: a part begins and ends inside one conversation each.
    split = written(
        rows.groupBy("conv_id", "part")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(
            "conv_id", "part",
            F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
            F.lead("part").over(parts).isNotNull().alias("goes_on"),
        )
        .where("before > 0 or goes_on"),
        "split-conversations",
    )
    depth = F.row_number().over(here) + F.coalesce("before", F.lit(0))
    ends = F.lead("place").over(here).isNull() & ~F.coalesce("goes_on", F.lit(False))

    def placed(rows: DataFrame, how: str) -> DataFrame:
        at = rows.join(F.broadcast(split), ["conv_id", "part"], how).select(
            "conv_id", "part", "place", "words", "a", "b", depth.alias("depth"), ends.alias("ends")
        )
        return at.withColumns({c: F.xxhash64("depth", F.lit(c), "a", "b") for c in ("a", "b")})

    # Digests of the earlier parts, again only for conversations that are split.
    carried = (
        placed(rows, "inner")
        .groupBy("conv_id", "part")
        .agg(F.bit_xor("a").alias("a0"), F.bit_xor("b").alias("b0"))
        .select("conv_id", "part", *[F.bit_xor(c).over(earlier).alias(c) for c in ("a0", "b0")])
    )
    return (
        placed(rows, "left")
        .join(F.broadcast(carried), ["conv_id", "part"], "left")
        .select(
            "conv_id", F.col("depth").cast("bigint").alias("depth"), "words", "ends",
            *[F.bit_xor(c).over(so_far).bitwiseXOR(F.coalesce(f"{c}0", F.lit(0))).alias(c) for c in ("a", "b")],
        )
    )


def _rolled_up(paths: DataFrame, band: int) -> DataFrame:
    """``node, depth, leaves, saved``: each node's values summed over its subtree.

    ``paths`` has, for each conversation and depth, the node there and that node's own
    values, which count in the row where ``conv_id`` is the node's name.
    """
    values = ["leaves", "saved"]
    banded = paths.withColumn("band", F.floor(F.col("depth") / band))
    # An array has at most ``band`` nodes: those of one conversation in one band.
    inside = (
        banded.groupBy("conv_id", "band")
        .agg(F.collect_list(F.struct("depth", "node", *values)).alias("nodes"))
        .select("conv_id", "nodes", F.explode(F.filter("nodes", lambda x: x["node"] == F.col("conv_id"))).alias("own"))
        .select("own", F.explode(F.filter("nodes", lambda x: x["depth"] <= F.col("own.depth"))).alias("above"))
        .select("above.node", "above.depth", *[f"own.{v}" for v in values])
        .groupBy("node", "depth")
        .agg(*map(_sum, values))
    )
    inside = written(inside, "band-totals")
    if paths.where(F.col("depth") >= band).isEmpty():
        return inside
    is_root = F.col("depth") % band == 0
    roots = paths.where(is_root).drop(*values).join(inside.where(is_root), ["node", "depth"])
    lower = written(roots.withColumn("depth", (F.col("depth") / band).cast("bigint")), "band-roots")
    complete = written(_rolled_up(lower, band), "root-totals")
    added = (
        complete.where("depth > 0")
        .select(F.col("node").alias("conv_id"), (F.col("depth") - 1).alias("band"), *values)
        .join(banded.where(~is_root).select("conv_id", "band", "node", "depth"), ["conv_id", "band"])
        .select("node", "depth", *values)
    )
    return (
        inside.where(~is_root)
        .unionByName(added)
        .unionByName(complete.withColumn("depth", F.col("depth") * band))
        .groupBy("node", "depth")
        .agg(*map(_sum, values))
    )


def _digests(ends: DataFrame) -> DataFrame:
    """``node, depth, ends_sha256``: the SHA-256 of a node's ``conv_id`` numbers, ascending and comma-joined.

    The ids are sorted by range and joined to short texts by many tasks.  One task then
    reads a node's texts in order and holds one batch of them at a time.
    """
    ids = (
        ends.repartitionByRange("depth", "node", "conv_id")
        .sortWithinPartitions("depth", "node", "conv_id")
        .withColumn("chunk", F.floor(F.monotonically_increasing_id() / _IDS_TOGETHER))
        .groupBy("depth", "node", "chunk")
        .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
        .repartition("depth", "node")
        .sortWithinPartitions("depth", "node", "chunk")
        .select("node", "depth", "ids")
    )
    schema = T.StructType([*ids.schema.fields[:2], T.StructField("ends_sha256", T.StringType())])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            done = []
            for node, depth, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if (node, depth) == current:
                    state.update(b",")
                else:
                    if current:
                        done.append((*current, state.hexdigest()))
                    current, state = (node, depth), hashlib.sha256()
                state.update(text.encode())
            yield _batch(done, batch.schema)
        if current:
            yield _batch([(*current, state.hexdigest())], batch.schema)

    def _batch(rows: list[tuple], schema_in: pa.Schema) -> pa.RecordBatch:
        columns = list(zip(*rows, strict=True)) or [(), (), ()]
        kinds = [schema_in.field(0).type, schema_in.field(1).type, pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], schema.names)

    return ids.mapInArrow(digest, schema)


def conversation_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    conv_id: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    band: int = BAND,
) -> DataFrame:
    """One row per distinct sequence of first turns, from the empty one at depth 0.

    Columns, apart from the digest all long: ``conv_id`` (the smallest conversation that
    starts with the sequence), ``depth`` (its turns), ``parent_conv_id`` (the same of the
    sequence without its last turn; null at depth 0), ``n_convs``, ``n_children``,
    ``n_leaves`` (sequences in the subtree that no conversation continues), ``saved_tokens``
    (words that need no second reading if the subtree's shared turns are read once) and
    ``ends_sha256`` (of the conversations that end here).

    Turns are ordered by ``turn``, null first, and turns with one number by a hash of
    their content; repeated rows are turns of their own.  A null role or text is an empty
    one.  Ids are integers, and rows without one are left out.  ``conversations`` may name
    conversations without turns, which end at depth 0.  Without any conversation there
    are no rows.  Other columns are not read.
    """
    prefixes = _prefixes(turns, F.col(conv_id).cast("bigint"), F.col(turn), F.col(role), F.col(text))
    ids = turns.select(F.col(conv_id).cast("bigint").alias("conv_id"), F.lit(False).alias("ends"))
    if conversations is not None:
        others = conversations.select(F.col(conv_id).cast("bigint").alias("conv_id"), F.lit(True).alias("ends"))
        ids = ids.unionByName(others)
    zero = [F.lit(0).cast("bigint").alias(c) for c in ("depth", "words", "a", "b")]
    starts = ids.where("conv_id is not null").groupBy("conv_id").agg(F.min("ends").alias("ends")).select("*", *zero)
    members = written(prefixes.unionByName(starts), "prefixes")

    # Stored, so that the join with it can be split where very many conversations share a node.
    nodes = written(
        members.groupBy("depth", "a", "b").agg(
            F.min("conv_id").alias("node"),
            F.count(F.lit(1)).alias("n_convs"),
            (F.count_if("ends") == F.count(F.lit(1))).cast("bigint").alias("leaves"),
            ((F.count(F.lit(1)) - 1) * F.max("words")).alias("saved"),
        ),
        "nodes",
    )
    paths = written(members.drop("words").join(nodes, ["depth", "a", "b"]).drop("a", "b"), "paths")
    totals = _rolled_up(paths.drop("ends", "n_convs"), band)

    own = paths.where("conv_id = node").select("node", "depth", "n_convs")
    above = paths.select(F.col("conv_id").alias("node"), (F.col("depth") + 1).alias("depth"), F.col("node").alias("parent"))
    own = written(own.join(above, ["node", "depth"], "left"), "own-nodes")
    children = own.groupBy(F.col("parent").alias("node"), (F.col("depth") - 1).alias("depth")).agg(
        F.count(F.lit(1)).alias("n_children")
    )
    digests = _digests(paths.where("ends").select("node", "depth", "conv_id"))
    return (
        own.join(totals, ["node", "depth"])
        .join(children, ["node", "depth"], "left")
        .join(digests, ["node", "depth"], "left")
        .select(
            F.col("node").alias("conv_id"),
            "depth",
            F.col("parent").alias("parent_conv_id"),
            "n_convs",
            F.coalesce("n_children", F.lit(0)).alias("n_children"),
            F.col("leaves").alias("n_leaves"),
            F.col("saved").alias("saved_tokens"),
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )
