"""A Merkle manifest of a table: one digest for all rows, and a proof for each.

Every row is a leaf of its source's tree, in the order of ``doc_id``; the
roots of these trees are the leaves of one more tree. ``FAN`` neighbours become
one node. Trees are cut into blocks of ``HEIGHT`` levels. A block is built by
one task and stored as one cell, in the van Emde Boas order: its upper half
first, then each subtree of the lower half, all laid out the same way. A node
and its relatives so lie close together whatever the size of a page or cache
line, and addresses follow from arithmetic. The roots of blocks are the leaves
of the blocks above them.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adtally.storage import run_dir

#: Children of a node, levels of a block with its leaves, and leaves of a full block.
FAN, HEIGHT = 16, 4
SPAN = FAN ** (HEIGHT - 1)
DIGEST = 32
#: Columns of a row that its leaf covers, in this order.
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
#: One step of a proof: the node's place among its siblings and their digests.
STEPS = "array<struct<place: int, siblings: binary>>"


def row_digest(columns: tuple[str, ...] = COLUMNS) -> Column:
    """SHA-256 of all values, each with its length in bytes before it; a null is a dash."""
    values = [F.col(f"`{c}`").cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in values)), 256)


def node_count(leaves, height: int):
    """Nodes of a tree of ``height`` levels over so many leaves."""
    return sum(-(-leaves // FAN ** level) for level in range(height))


def address(level: int, index, leaves, height: int):
    """Where a block stores node ``index`` of a level (0: leaves), counted in nodes.

    ``index`` and ``leaves`` are numbers or arrays of them. Blocks with fewer
    leaves than full ones have no gaps.
    """
    if height == 1:
        return index
    low = height // 2
    tops = -(-leaves // FAN ** low)
    if level >= low:
        return address(level - low, index, tops, height - low)
    full = FAN ** (low - 1)
    tree, inner = np.divmod(index, FAN ** (low - 1 - level))
    return (node_count(tops, height - low) + tree * node_count(full, low)
            + address(level, inner, np.minimum(full, leaves - tree * full), low))


def join_nodes(nodes: list[bytes]) -> bytes:
    """The digest of siblings' parent: that of their digests as hexadecimal text."""
    return sha256("".join(node.hex() for node in nodes).encode()).digest()


def _height(leaves: int, total: int) -> int:
    """Levels of a block; only the last block of a tree ends where one node remains."""
    height = 1
    while leaves > 1 and total <= SPAN or total > SPAN and height < HEIGHT:
        leaves, height = -(-leaves // FAN), height + 1
    return height


def build_block(leaves: list[bytes], height: int) -> bytes:
    """All nodes of a block in the order of ``address``."""
    stored = np.empty((int(node_count(len(leaves), height)), DIGEST), np.uint8)
    nodes = leaves
    for level in range(height):
        stored[address(level, np.arange(len(nodes)), len(leaves), height)] = np.frombuffer(
            b"".join(nodes), np.uint8).reshape(-1, DIGEST)
        nodes = [join_nodes(nodes[a:a + FAN]) for a in range(0, len(nodes), FAN)]
    return stored.tobytes()


def proofs(block: bytes, leaves: int, height: int) -> list[list[dict]]:
    """For each leaf, its siblings on the way to the root of its block."""
    levels = []
    for level in range(height - 1):
        places = address(level, np.arange(-(-leaves // FAN ** level)), leaves, height) * DIGEST
        nodes = [block[a:a + DIGEST] for a in places.tolist()]
        runs = [nodes[a:a + FAN] for a in range(0, len(nodes), FAN)]
        levels.append([{"place": i, "siblings": b"".join(run[:i] + run[i + 1:])} for run in runs for i in range(len(run))])
    return [[steps[leaf // FAN ** level] for level, steps in enumerate(levels)] for leaf in range(leaves)]


def fold(leaf: bytes, steps: list[dict]) -> bytes:
    """The root that a leaf and its siblings lead to."""
    for step in steps:
        siblings = [step["siblings"][a:a + DIGEST] for a in range(0, len(step["siblings"]), DIGEST)]
        leaf = join_nodes([*siblings[:step["place"]], leaf, *siblings[step["place"]:]])
    return leaf


def _number(leaves: DataFrame, order: list[str], folder: str) -> DataFrame:
    """Adds to ``tree, ..., digest`` each leaf's ``place`` within its tree, in ``order``, and the tree's ``total``.

    Rows are sorted over all tasks, so a tree of any size is spread over many of them.
    """
    spark = leaves.sparkSession
    (leaves.orderBy("tree", *order).withColumn("row", F.monotonically_increasing_id())
     .withColumn("part", F.shiftright("row", 33)).write.parquet(folder))
    rows = spark.read.parquet(folder)
    parts = rows.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("rows"))
    tree = Window.partitionBy("tree")
    parts = parts.select(F.col("tree").alias("of"), F.col("part").alias("in"), F.sum("rows").over(tree).alias("total"),
                         (F.sum("rows").over(tree.orderBy("part")) - F.col("rows") - F.col("first")).alias("shift"))
    return (rows.join(parts, F.col("tree").eqNullSafe(F.col("of")) & (F.col("part") == F.col("in")))
            .withColumn("place", F.col("row") + F.col("shift")).drop("row", "part", "of", "in", "shift"))


def _build(leaves: DataFrame, folder: str) -> int:
    """Writes the blocks over ``tree, place, total, digest``, one folder per layer; returns the number of layers."""
    def build(table):
        order = np.argsort(table["place"].to_numpy())
        digests = table["digest"].to_pylist()
        total = table["total"][0].as_py()
        height = _height(len(order), total)
        block = build_block([digests[i] for i in order], height)
        root = int(address(height - 1, 0, len(order), height)) * DIGEST
        return pa.table({"tree": table["tree"][:1], "block": table["block"][:1], "total": pa.array([total]),
                         "leaves": pa.array([len(order)]), "nodes": pa.array([block], pa.binary()),
                         "root": pa.array([block[root:root + DIGEST]], pa.binary())})

    layer, spark = 0, leaves.sparkSession
    while True:
        (leaves.select("tree", "place", "total", "digest", F.floor(F.col("place") / SPAN).alias("block")).groupBy("tree", "block")
         .applyInArrow(build, "tree string, block long, total long, leaves long, nodes binary, root binary")
         .write.parquet(f"{folder}/{layer}"))
        below = spark.read.parquet(f"{folder}/{layer}").where(F.col("total") > SPAN)
        layer += 1
        if below.isEmpty():
            return layer
        leaves = below.select("tree", F.col("block").alias("place"),
                              F.ceil(F.col("total") / SPAN).alias("total"), F.col("root").alias("digest"))


def _leaf_proofs(blocks: DataFrame) -> DataFrame:
    """``tree, place, steps`` up to the top for every leaf of blocks that have the steps ``above`` them."""
    def prove(batches):
        for batch in batches:
            for row in batch.to_pylist():
                steps = [own + row["above"] for own in
                         proofs(row["nodes"], row["leaves"], _height(row["leaves"], row["total"]))]
                yield pa.RecordBatch.from_pylist(
                    [{"tree": row["tree"], "place": row["block"] * SPAN + i, "steps": s} for i, s in enumerate(steps)],
                    schema=pa.schema([("tree", pa.string()), ("place", pa.int64()), ("steps", pa.list_(
                        pa.struct([("place", pa.int32()), ("siblings", pa.binary())])))]))

    return blocks.mapInArrow(prove, f"tree string, place long, steps {STEPS}")


def _blocks_with_steps(spark: SparkSession, folder: str, layers: int, tops: DataFrame) -> DataFrame:
    """The lowest blocks with the steps above them; ``tops`` holds the steps above each whole tree."""
    steps = None
    for layer in reversed(range(layers)):
        blocks = spark.read.parquet(f"{folder}/{layer}")
        tree = F.col("tree").eqNullSafe(F.col("of"))
        above = (blocks.where(F.col("total") <= SPAN)
                 .join(tops.select(F.col("tree").alias("of"), F.col("steps").alias("above")), tree).drop("of"))
        if steps is not None:
            above = above.unionByName(
                blocks.where(F.col("total") > SPAN)
                .join(steps.select(F.col("tree").alias("of"), F.col("place").alias("at"), F.col("steps").alias("above")),
                      tree & (F.col("block") == F.col("at"))).drop("of", "at"))
        if layer == 0:
            return above
        steps = _leaf_proofs(above)
    raise ValueError("a manifest has at least one layer")


@dataclass(frozen=True)
class Manifest:
    """Where a manifest lies, its layers of blocks, and the columns that it covers."""

    folder: str
    layers: int
    columns: tuple[str, ...]


def write_manifest(docs: DataFrame, folder: str | None = None, columns: tuple[str, ...] = COLUMNS) -> Manifest:
    """Builds the manifest of all rows under ``folder`` (by default a new one in the shared folder).

    ``docs`` needs ``doc_id``, ``source`` and ``columns``. Rows without a
    source form a tree of their own; repeated ids are ordered by their digests.
    Other columns are not covered. An empty table has an empty manifest.
    """
    spark = docs.sparkSession
    folder = folder or run_dir(spark, "manifest")
    rows = docs.select(F.col("source").cast("string").alias("tree"), "doc_id",
                       F.unhex(row_digest(columns)).alias("digest"))
    _number(rows, ["doc_id", "digest"], f"{folder}/rows").write.parquet(f"{folder}/leaves")
    layers = _build(spark.read.parquet(f"{folder}/leaves"), f"{folder}/blocks")

    last = spark.read.parquet(*(f"{folder}/blocks/{i}" for i in range(layers))).where(F.col("total") <= SPAN)
    sources = last.select(F.lit("").alias("tree"), F.col("tree").alias("source"), F.col("root").alias("digest"))
    _number(sources, ["source"], f"{folder}/source-rows").write.parquet(f"{folder}/sources")
    top = _build(spark.read.parquet(f"{folder}/sources"), f"{folder}/top")

    nothing = spark.range(1).select(F.lit("").alias("tree"), F.array().cast(STEPS).alias("steps"))
    steps = _leaf_proofs(_blocks_with_steps(spark, f"{folder}/top", top, nothing)).drop("tree")
    root = (spark.read.parquet(*(f"{folder}/top/{i}" for i in range(top))).where(F.col("total") <= SPAN)
            .select("root"))
    (spark.read.parquet(f"{folder}/sources").join(steps, "place").join(F.broadcast(root))
     .select(F.col("source").alias("tree"), F.col("digest").alias("subroot"), "root", "steps")
     .write.parquet(f"{folder}/tops"))
    return Manifest(folder, layers, columns)


def check_rows(docs: DataFrame, manifest: Manifest) -> DataFrame:
    """Proves each row that the manifest covers against ``docs``, the table as it is now.

    Returns ``doc_id, leaf, subroot, root, proof_sha256, folded_root,
    verified``. ``leaf`` to ``proof_sha256`` (the digest of all siblings on the
    way to the root) are the manifest's; ``folded_root`` is the root that the
    row's present content leads to, null if the row is gone. If ``docs`` has
    several rows with one id, that with the smallest digest stands for all.
    Rows that the manifest does not cover are left out.
    """
    spark = docs.sparkSession
    tops = spark.read.parquet(f"{manifest.folder}/tops")
    roots = tops.select(F.col("tree").alias("of"), "subroot", F.col("root").alias("top"))
    blocks = (_blocks_with_steps(spark, f"{manifest.folder}/blocks", manifest.layers, tops)
              .join(roots, F.col("tree").eqNullSafe(F.col("of"))).drop("of", "root"))
    now = (docs.select(F.col("doc_id").alias("id"), F.unhex(row_digest(manifest.columns)).alias("now"))
           .groupBy("id").agg(F.min("now").alias("now")))
    leaves = (spark.read.parquet(f"{manifest.folder}/leaves").drop("total")
              .join(now, F.col("doc_id").eqNullSafe(F.col("id")), "left").drop("id")
              .withColumn("block", F.floor(F.col("place") / SPAN)))
    names = ["leaf", "subroot", "root", "proof_sha256", "folded_root"]

    def prove(rows, blocks):
        block = blocks.to_pylist()[0]
        steps = proofs(block["nodes"], block["leaves"], _height(block["leaves"], block["total"]))
        out = []
        for place, leaf, now in zip(*(rows[c].to_pylist() for c in ("place", "digest", "now"))):
            path = steps[place % SPAN] + block["above"]
            proof = sha256("".join(step["siblings"].hex() for step in path).encode())
            out.append((leaf.hex(), block["subroot"].hex(), block["top"].hex(), proof.hexdigest(),
                        fold(now, path).hex() if now else None))
        columns = [pa.array(column, pa.string()) for column in zip(*out)]
        same = pc.fill_null(pc.equal(columns[2], columns[4]), False)
        return pa.table([rows["doc_id"], *columns, same], ["doc_id", *names, "verified"])

    kept = leaves.schema["doc_id"].dataType.simpleString()
    return (leaves.groupBy("tree", "block").cogroup(blocks.groupBy("tree", "block"))
            .applyInArrow(prove, f"doc_id {kept}, {' string, '.join(names)} string, verified boolean"))
