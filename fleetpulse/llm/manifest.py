"""Merkle manifest of a dataset: one hash commits to all rows, and each row has a proof.

The rows of a group (a language, say) are the leaves of a binary hash tree; the roots of all
groups are the leaves of one more tree. Only every ``STEP``-th level is stored, as blocks of the
nodes under one node of the next stored level. To extract proofs, the levels between are computed
again from each stored block; the siblings that the proofs need are kept and the rest is discarded.
Blocks have at most ``2 ** STEP`` nodes, so any number of rows is handled in small groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpulse.session import ensure_checkpoint_dir

STEP = 8
WIDTH = 1 << STEP

#: The hashes of all levels of a block, from its stored nodes up to its top.
LEVELS = f"""
aggregate(
  filter(sequence(0, {STEP - 1}), level -> total > shiftleft(1L, level)),
  array(transform(nodes, node -> node.hash)),
  (levels, level) -> concat(levels, array(transform(
    sequence(0, (size(element_at(levels, -1)) - 1) div 2),
    i -> sha2(concat(get(element_at(levels, -1), 2 * i), coalesce(get(element_at(levels, -1), 2 * i + 1), '')), 256)))))
"""
#: What is hashed before and after node number ``i`` of a block and those above it.
SIBLINGS = """
transform(slice(levels, 1, size(levels) - 1), (hashes, level) -> named_struct(
  'before', if(shiftright(i, level) % 2 = 1, get(hashes, shiftright(i, level) - 1), ''),
  'after', if(shiftright(i, level) % 2 = 0, coalesce(get(hashes, shiftright(i, level) + 1), ''), '')))
"""
PROOF = "array<struct<before:string,after:string>>"


def row_hash(*fields: Column | str) -> Column:
    """SHA-256 of a row: each field as its length in bytes, a colon and its text, or ``-`` if null."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def numbered(rows: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    """Add ``place`` (from 0, nulls first) and ``total`` within each group, however large.

    Rows are sorted over all partitions at once; a small table of each partition's share of each
    group then gives the places.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    spread = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    ranked = spread.withColumn("_at", F.monotonically_increasing_id()).withColumn("_part", F.shiftright("_at", 33)).checkpoint()
    shares = ranked.groupBy(F.col(group).alias("_group"), F.col("_part").alias("_own")).agg(F.min("_at").alias("_first"), F.count("*").alias("_rows"))
    whole = Window.partitionBy("_group")
    before = F.sum("_rows").over(whole.orderBy("_own")) - F.col("_rows")
    shares = shares.withColumns({"_before": before, "total": F.sum("_rows").over(whole)})
    found = ranked.join(shares, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_part") == F.col("_own")))
    return found.select(*rows.columns, (F.col("_at") - F.col("_first") + F.col("_before")).alias("place"), "total")


def _store_trees(nodes: DataFrame, folder: str) -> DataFrame:
    """Store every ``STEP``-th level of each ``tree`` and return the roots: ``tree`` and ``hash``.

    ``nodes`` are the leaves, with ``place``, ``total``, ``hash`` and ``row``, which is kept beside the hash.
    """
    spark, kind = nodes.sparkSession, nodes.schema["row"].dataType
    largest, level = nodes.agg(F.max("total")).first()[0] or 0, 0
    while True:
        blocks = nodes.groupBy("tree", "total", F.shiftright("place", STEP).alias("block")).agg(
            F.sort_array(F.collect_list(F.struct("place", "hash", "row"))).alias("nodes")
        )
        blocks.write.parquet(f"{folder}/level={level}")
        if largest <= WIDTH:
            break
        largest, below, level = -(-largest // WIDTH), level, level + 1
        tops = spark.read.parquet(f"{folder}/level={below}").filter(F.col("total") > WIDTH)
        nodes = tops.select(
            "tree", F.col("block").alias("place"), F.ceil(F.col("total") / WIDTH).alias("total"),
            F.expr(f"element_at({LEVELS}, -1)[0]").alias("hash"), F.lit(None).cast(kind).alias("row"),
        )
    return spark.read.parquet(folder).filter(F.col("total") <= WIDTH).select("tree", F.expr(f"element_at({LEVELS}, -1)[0]").alias("hash"))


def _prove_leaves(spark: SparkSession, folder: str, ends: DataFrame) -> DataFrame:
    """Leaves with their proofs. ``ends`` has for each ``tree`` the ``proof`` of its root and what else
    goes to its leaves."""
    stored = spark.read.parquet(folder)
    carried = [c for c in ends.columns if c != "tree"]
    ends, above = ends.withColumnRenamed("tree", "_tree"), None
    for level in range(stored.agg(F.max("level")).first()[0] or 0, -1, -1):
        blocks = stored.filter(F.col("level") == level)
        found = blocks.filter(F.col("total") <= WIDTH).join(ends, F.col("tree").eqNullSafe(F.col("_tree"))).drop("_tree")
        if above is not None:
            upper = above.select(F.col("tree").alias("_tree"), F.col("node.place").alias("_place"), *carried)
            within = F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("block") == F.col("_place"))
            found = found.unionByName(blocks.filter(F.col("total") > WIDTH).join(upper, within).drop("_tree", "_place"))
        each = found.withColumn("levels", F.expr(LEVELS)).select("tree", *carried, "levels", F.posexplode("nodes").alias("i", "node"))
        above = each.withColumn("proof", F.concat(F.expr(SIBLINGS), F.col("proof"))).drop("levels", "i")
    return above


def write_manifest(documents: DataFrame, folder: str, leaf: Column, group: str = "lang", key: str = "doc_id", keep: Sequence[str] = ()) -> None:
    """Store the manifest of ``documents`` in a new ``folder``.

    ``leaf`` is the hash of a row (see ``row_hash``). Each group's leaves follow ``key``, groups
    follow each other by code point, and nulls come first. Rows with equal keys are ordered by their
    hashes; repeated rows have a leaf each. The columns ``keep`` are stored with the leaves. An empty
    table gives a manifest without rows.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    row = F.struct(F.col(key), *(F.col(c) for c in keep if c != key))
    leaves = documents.select(F.col(group).alias("tree"), F.col(key).alias("key"), leaf.alias("hash"), row.alias("row")).checkpoint()  # texts are hashed once
    roots = _store_trees(numbered(leaves, "tree", ["key", "hash"]).drop("key"), f"{folder}/rows")
    names = roots.select(F.lit(0).alias("tree"), F.col("tree").alias("key"), "hash", F.struct(F.col("tree").alias("group")).alias("row"))
    _store_trees(numbered(names, "tree", ["key"]).drop("key"), f"{folder}/groups")


def read_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each row of the dataset: the stored columns, ``leaf``, ``subroot`` (of its group),
    ``root`` and ``proof``, the hashes to put before and after at each level (see ``folded``)."""
    top = spark.read.parquet(f"{folder}/groups").filter(F.col("total") <= WIDTH)
    ends = top.select("tree", F.expr(f"element_at({LEVELS}, -1)[0]").alias("root"), F.array().cast(PROOF).alias("proof"))
    groups = _prove_leaves(spark, f"{folder}/groups", ends)
    rows = _prove_leaves(spark, f"{folder}/rows", groups.select(F.col("node.row.group").alias("tree"), F.col("node.hash").alias("subroot"), "root", "proof"))
    return rows.select("node.row.*", F.col("node.hash").alias("leaf"), "subroot", "root", "proof")
