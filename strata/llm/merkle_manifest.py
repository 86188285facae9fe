"""A Merkle tree over a dataset's rows that tells, row by row, whether the data still is what it was.

Every row is a leaf: the SHA-256 of its columns. Per source, leaves in order of their id are
hashed in runs of 16, the results again, until one hash is left; the sources' hashes make
one root in the same way. All digests are hashed as lower-case hex text.

A parent keeps a copy of its hash state before each child's slot. To see what the root becomes
with another leaf, the state of the leaf's slot takes the new digest and the siblings to its
right, and so on up the tree; what lies to the left is never hashed again.

The tree is built and folded in tiers of three levels: one task holds 4,096 neighbouring nodes
and the siblings on their way to the root. So one large source spreads over many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.scratch import materialize, small_side

#: Children of one parent.
FANOUT = 16
#: Levels that one task builds.
TIER = 3

#: A node's slot in its parent: the hash state before it, and the digests to its left and right.
Slot = tuple["hashlib._Hash", bytes, bytes]


def leaf_hash(columns: Sequence[Column]) -> Column:
    """SHA-256 of the columns as text, each with its length in bytes before it; a null is ``-``."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def levels_above(nodes: int, most: int) -> int:
    """How many levels lie above so many nodes, up to ``most``."""
    levels = 0
    while nodes > 1 and levels < most:
        nodes, levels = -(-nodes // FANOUT), levels + 1
    return levels


def grow(nodes: list[bytes], levels: int) -> tuple[list[list[Slot]], bytes]:
    """The slots of all nodes on each of ``levels`` levels, and the digest on top of them."""
    slots = []
    for _ in range(levels):
        row, parents = [], []
        for first in range(0, len(nodes), FANOUT):
            run, state = nodes[first : first + FANOUT], hashlib.sha256()
            for i, child in enumerate(run):
                row.append((state.copy(), b"".join(run[:i]), b"".join(run[i + 1 :])))
                state.update(child)
            parents.append(state.hexdigest().encode())
        slots.append(row)
        nodes = parents
    return slots, nodes[0]


def _digests(column: pa.ChunkedArray) -> list[bytes]:
    return [x.hex().encode() for x in column.to_pylist()]


def _numbered(nodes: DataFrame, order: list[str], name: str) -> DataFrame:
    """``nodes`` with their position in their tree (``at``) and the tree's number of nodes (``size``).

    Rows are sorted over all tasks; only one count per tree and task is added up in order.
    """
    parts = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = nodes.repartitionByRange(parts, "tree", *order).sortWithinPartitions("tree", *order)
    # The upper bits of this number are the task's, the lower 33 count its rows.
    ordered = materialize(ordered.withColumn("row", F.monotonically_increasing_id()), name)
    ordered = ordered.withColumn("part", F.shiftright("row", 33))
    runs = ordered.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    runs = runs.select(
        "tree", "part", (F.sum("n").over(tree.orderBy("part")) - F.col("n") - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size")
    )
    runs = small_side(materialize(runs, f"{name}-runs"))
    return ordered.join(runs, ["tree", "part"]).withColumn("at", F.col("row") + F.col("shift")).drop("row", "part", "shift")


def _climb(nodes: DataFrame, tier: int) -> DataFrame:
    """The nodes ``tier`` levels up, or the tops of the trees that end before."""
    width = FANOUT**tier

    def top(table: pa.Table) -> pa.Table:
        table = table.sort_by("at")
        digest = grow(_digests(table.column("digest")), levels_above(table.column("size")[0].as_py(), tier))[1]
        return pa.table({
            "tree": table.column("tree").slice(0, 1), "digest": pa.array([bytes.fromhex(digest.decode())], pa.binary()),
            "at": table.column("block").slice(0, 1), "size": pa.array([-(-table.column("size")[0].as_py() // width)], pa.int64()),
        })

    rows = nodes.select("tree", "digest", "at", "size", F.expr(f"at div {width}").alias("block"))
    return rows.groupBy("tree", "block").applyInArrow(top, "tree string, digest binary, at bigint, size bigint")


#: What a node needs to know of the tree above it: on each level, the digests left and right of its way up.
_PATH = "lefts array<binary>, rights array<binary>, subroot binary"


def _descend(nodes: DataFrame, above: DataFrame, tier: int) -> DataFrame:
    """The paths of ``nodes``, from those of the nodes ``tier`` levels up."""

    def extend(table: pa.Table, parent: pa.Table) -> pa.Table:
        table = table.sort_by("at")
        slots, _ = grow(_digests(table.column("digest")), levels_above(table.column("size")[0].as_py(), tier))
        lefts, rights = parent.column("lefts")[0].as_py(), parent.column("rights")[0].as_py()
        ways = [[row[i // FANOUT**level] for level, row in enumerate(slots)] for i in range(table.num_rows)]
        return pa.table({
            "tree": table.column("tree"), "at": table.column("at"),
            "lefts": pa.array([[left for _, left, _ in way] + lefts for way in ways], pa.list_(pa.binary())),
            "rights": pa.array([[right for _, _, right in way] + rights for way in ways], pa.list_(pa.binary())),
            "subroot": pa.array([parent.column("subroot")[0].as_py()] * table.num_rows, pa.binary()),
        })

    rows = nodes.select("tree", "digest", "at", "size", F.expr(f"at div {FANOUT**tier}").alias("block"))
    return rows.groupBy("tree", "block").cogroup(above.groupBy("tree", "at")).applyInArrow(extend, f"tree string, at bigint, {_PATH}")


def _tiers(nodes: DataFrame, tier: int, name: str) -> list[DataFrame]:
    """The given nodes and those of each tier above, up to one node per tree."""
    found, most = [nodes], nodes.agg(F.max("size")).first()[0] or 0
    while most > 1 or len(found) == 1:
        found.append(materialize(_climb(found[-1], tier), f"{name}-{len(found)}"))
        most = -(-most // FANOUT**tier)
    return found


def fold_leaves(leaves: DataFrame, id_column: str = "doc_id", tree_column: str = "source", tier: int = TIER) -> DataFrame:
    """Build the tree over ``leaves`` and fold every leaf, or its replacement, up to the root.

    ``leaves`` has an integer id, a source, ``leaf`` (hex SHA-256) and ``replacement`` (the same for
    the row as it is found now, or null if it wasn't looked at again). Returns per leaf its id,
    leaf, subroot (of its source), root, proof_sha256 (the hash of all siblings on its way up, from
    the leaf's on), folded_root, and verified: whether the folded root is the root.

    A null source is a source of its own and comes first, as do null ids within a source. Leaves that
    share an id are ordered by their hash, so repeated rows are leaves side by side. No leaves, no rows.
    """
    spark = leaves.sparkSession
    given = leaves.select(
        F.coalesce(F.concat(F.lit("="), F.col(tree_column).cast("string")), F.lit("")).alias("tree"), F.col(id_column).cast("bigint").alias("id"),
        F.unhex("leaf").alias("digest"), F.unhex("replacement").alias("replacement"), F.monotonically_increasing_id().alias("tie"),
    )
    # Stored first, as sorting reads its input twice. The tie number spreads equal rows over tasks.
    nodes = _numbered(materialize(given, "leaves"), ["id", "digest", "tie"], "ordered-leaves").drop("tie")
    tiers = _tiers(nodes, tier, "nodes")
    sources = _numbered(tiers[-1].select(F.lit("").alias("tree"), F.col("tree").alias("source"), "digest"), ["source"], "sources")
    tops = _tiers(sources, tier, "tops")
    root = tops[-1].first()
    if root is None:
        schema = "leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
        return spark.createDataFrame([], f"`{id_column}` bigint, {schema}")
    root = root["digest"].hex()
    none = F.array().cast("array<binary>")
    paths = tops[-1].select("tree", "at", none.alias("lefts"), none.alias("rights"), F.lit(None).cast("binary").alias("subroot"))
    for level in reversed(tops[:-1]):
        paths = _descend(level, paths, tier)
    paths = sources.select("tree", "at", "source", "digest").join(paths.drop("subroot"), ["tree", "at"]).select(
        F.col("source").alias("tree"), F.lit(0).cast("bigint").alias("at"), "lefts", "rights", F.col("digest").alias("subroot")
    )
    for level in reversed(tiers[1:-1]):
        paths = _descend(level, paths, tier)
    paths = materialize(paths, "paths")

    def fold(table: pa.Table, parent: pa.Table) -> pa.Table:
        table = table.sort_by("at")
        nodes = _digests(table.column("digest"))
        slots, _ = grow(nodes, levels_above(table.column("size")[0].as_py(), tier))
        lefts, rights = parent.column("lefts")[0].as_py(), parent.column("rights")[0].as_py()
        upper = [(hashlib.sha256(left), left, right) for left, right in zip(lefts, rights, strict=True)]
        proofs, roots = [], []
        for i, (leaf, new) in enumerate(zip(nodes, table.column("replacement").to_pylist(), strict=True)):
            way = [row[i // FANOUT**level] for level, row in enumerate(slots)] + upper
            proofs.append(hashlib.sha256(b"".join(part for _, left, right in way for part in (left, right))).hexdigest())
            digest = leaf if new is None else new.hex().encode()
            for state, _, right in way:
                resumed = state.copy()
                resumed.update(digest + right)
                digest = resumed.hexdigest().encode()
            roots.append(digest.decode())
        same = [parent.column("subroot")[0].as_py().hex()] * len(nodes), [root] * len(nodes)
        return pa.table([
            table.column("id"), pa.array([x.decode() for x in nodes]), *map(pa.array, same), pa.array(proofs), pa.array(roots),
            pa.array([x == root for x in roots]),
        ], names=[id_column, "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"])

    rows = nodes.withColumn("block", F.expr(f"at div {FANOUT**tier}"))
    schema = f"`{id_column}` bigint, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    return rows.groupBy("tree", "block").cogroup(paths.groupBy("tree", "at")).applyInArrow(fold, schema)


def check_rows(stored: DataFrame, found: Column, columns: Sequence[str], text_column: str = "text", **names: str) -> DataFrame:
    """``fold_leaves`` over the rows of ``stored``, where ``found`` is what their text is now (null: as stored)."""
    leaf = leaf_hash([F.col(c) for c in columns])
    changed = F.when(found.isNotNull(), leaf_hash([found if c == text_column else F.col(c) for c in columns]))
    id_column, tree_column = names.get("id_column", "doc_id"), names.get("tree_column", "source")
    rows = stored.select(F.col(id_column), F.col(tree_column), leaf.alias("leaf"), changed.alias("replacement"))
    return fold_leaves(rows, id_column, tree_column)
