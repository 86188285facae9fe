"""The Merkle manifest against a plain recursion. All rows are made up for the tests."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from strata.llm import merkle_manifest

COLUMNS = ["doc_id", "source", "text"]


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row: tuple) -> str:
    return sha(*("-" if x is None else f"{len(str(x).encode())}:{x}" for x in row))


def climb(nodes: list[str], at: int) -> tuple[str, list[list[str]]]:
    """The digest on top, and the runs on the way up from one node."""
    runs = []
    while len(nodes) > 1:
        first = at // 16 * 16
        runs.append([(x, i == at) for i, x in enumerate(nodes[first : first + 16], first)])
        nodes, at = [sha(*nodes[i : i + 16]) for i in range(0, len(nodes), 16)], at // 16
    return nodes[0], runs


def expected(rows: list[tuple], changed: dict) -> dict:
    """By position in the whole order: what each leaf must give."""
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: sorted((r[0] is not None, r[0] or 0, leaf_of(r)) for r in rows if r[1] == s) for s in sources}
    subroots = [climb([x for *_, x in trees[s]], 0)[0] for s in sources]
    out = []
    for k, source in enumerate(sources):
        leaves = [x for *_, x in trees[source]]
        for i, (known, key, leaf) in enumerate(trees[source]):
            subroot, lower = climb(leaves, i)
            root, upper = climb(subroots, k)
            folded = changed.get(leaf, leaf)
            for run in lower + upper:
                folded = sha(*(folded if own else x for x, own in run))
            proof = sha(*(x for run in lower + upper for x, own in run if not own))
            out.append((key if known else None, leaf, subroot, root, proof, folded, folded == root))
    return sorted(out, key=str)


@pytest.mark.parametrize("tier", [1, 3])
def test_equals_a_plain_recursion(spark, tier):
    rows = [(i * 7 % 4001 if tier == 3 else i, "big", f"Text {i}") for i in range(4001 if tier == 3 else 300)]
    rows += [(i, s, "Aa" * (i % 3)) for s, n in ((None, 17), ("é", 1), ("", 2), ("z", 16), ("Z", 18)) for i in range(n)]
    rows += [(i, f"s{i:02}", None) for i in range(20)]
    rows += [(3, "big", "again"), (3, "big", "again"), (None, "z", "no id"), (None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, text string").withColumn("tree", F.lit(1)).withColumn("leaf", F.lit("x"))
    lower = F.when(F.col("doc_id") % 5 == 0, F.lower("text"))
    changed = {leaf_of(r): leaf_of((r[0], r[1], r[2].lower())) for r in rows if r[2] is not None and r[0] is not None and r[0] % 5 == 0}
    leaf = merkle_manifest.leaf_hash([F.col(c) for c in COLUMNS])
    new = F.when(lower.isNotNull(), merkle_manifest.leaf_hash([F.col("doc_id"), F.col("source"), lower]))
    found = merkle_manifest.fold_leaves(docs.select("doc_id", "source", leaf.alias("leaf"), new.alias("replacement")), tier=tier).collect()
    assert sorted(map(tuple, found), key=str) == expected(rows, changed)


def test_only_changed_rows_fail(spark):
    docs = spark.createDataFrame([(1, "a", "Hello"), (2, "a", "hello"), (3, None, None)], "doc_id bigint, source string, text string")
    found = merkle_manifest.check_rows(docs, F.lower("text"), COLUMNS).collect()
    assert {r.doc_id: r.verified for r in found} == {1: False, 2: True, 3: True}
    assert merkle_manifest.check_rows(docs.limit(0), F.lower("text"), COLUMNS).count() == 0


def test_one_row_is_its_own_root(spark):
    docs = spark.createDataFrame([(1, None, "x")], "doc_id bigint, source string, text string")
    row = merkle_manifest.check_rows(docs, F.lit(None).cast("string"), COLUMNS).first()
    assert row.leaf == row.subroot == row.root == row.folded_root == leaf_of((1, None, "x"))
    assert row.proof_sha256 == sha() and row.verified
