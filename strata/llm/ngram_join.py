"""Exact n-gram Jaccard self-join with a token-group matrix.

Two documents link when their sets of word n-grams have a Jaccard similarity of at least
``percent`` / 100. The join never compares all pairs. It works on a matrix that says which
tokens (n-gram hashes) occur in which groups of documents, and on one bound: a document
with n tokens can link into a group only if the group's token union holds at least
percent % of these n.

1. *Everything else as one group.* Over a fixed slice of the hash range, tokens that occur
   in one set only are counted per set. A set with more of them than a link may lack has
   no link at all. This drops nearly all unique documents after one aggregation of a
   fraction of the tokens. The sets that remain are bounded again by all their tokens.
2. *Groups of similar documents.* Each set keeps its rarest tokens, enough that two linked
   sets share one. Each token names one set as its leader; sets that prove to link with
   a leader form its group. A group of thousands of near copies costs one comparison per
   member and leader.
3. *The matrix.* Groups that share a rare token are candidates. Members whose overlap with
   the other group's token union is below the bound stay closed; only the open ones are
   compared, set with set.

Links inside a group are implied by those to its leader, so components are exact.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.arrow_text import (
    SPACES, lower_ascii, mixed, sequence_hash, slices, span_hashes, spans, utf8, window_hashes,
)
from strata.llm.components import connected_components
from strata.llm.scratch import materialize, small_side


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its runs of ``size`` words, A-Z lower-cased.

    A text with fewer words counts as one run; a null text or one without words gives an
    empty array.
    """
    data, offsets = utf8(texts)
    for first, last in slices(offsets):
        part = lower_ascii(data[offsets[first] : offsets[last]])
        starts, ends, at = spans(~SPACES[part], offsets[first : last + 1] - offsets[first])
        words = span_hashes(part, starts, ends)
        runs = window_hashes(words, size)
        for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True):
            if b - a < size:
                yield np.array([sequence_hash(words[a:b])] if b > a else [], dtype=np.uint64)
            else:
                tokens = np.sort(runs[a : b - size + 1])
                yield tokens[np.concatenate(([True], tokens[1:] != tokens[:-1]))]


def _set_key(tokens: np.ndarray) -> int:
    """A 64-bit name for a set of tokens; equal sets have equal names."""
    return int(mixed(mixed(tokens).sum(keepdims=True) + np.uint64(len(tokens)))[0].astype(np.int64))


def _set_table(docs: DataFrame, size: int, share: float) -> DataFrame:
    """(doc_id, n_shingles, set_key, tokens): tokens in the lowest ``share`` of the hash range."""
    limit = np.uint64(min(int(share * 2.0**64), 2**64 - 1))

    def build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, 1000) for b in batches for i in range(0, b.num_rows, 1000)):
            sizes, keys, kept = [], [], []
            for tokens in shingle_sets(batch.column(1), size):
                sizes.append(len(tokens))
                keys.append(_set_key(tokens))
                kept.append(tokens[: np.searchsorted(tokens, limit, side="right")])
            ends = np.cumsum([0, *map(len, kept)], dtype=np.int32)
            values = np.concatenate(kept).view(np.int64) if kept else np.zeros(0, dtype=np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(values))],
                names=["doc_id", "n_shingles", "set_key", "tokens"],
            )

    return docs.mapInArrow(build, "doc_id bigint, n_shingles bigint, set_key bigint, tokens array<bigint>")


def _may_link(a: str, b: str, percent: int):
    """Whether sets of ``a`` and ``b`` tokens are close enough in size to link."""
    return F.expr(f"100 * least({a}, {b}) >= {percent} * greatest({a}, {b})")


def _linked_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those pairs (a, b) of set keys whose sets link, compared token by token."""
    left = sets.select(F.col("set_key").alias("a"), F.col("tokens").alias("ta"))
    right = sets.select(F.col("set_key").alias("b"), F.col("tokens").alias("tb"))
    common = F.size(F.array_intersect("ta", "tb")).cast("bigint")
    return (
        pairs.join(left, "a").join(right, "b")
        .where(100 * common >= percent * (F.size("ta") + F.size("tb") - common))
        .select("a", "b")
    )


def _candidate_sets(profile: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """(set_key, n, tokens) of every distinct set that the one-group bound leaves open."""
    alone = (
        profile.select("set_key", F.explode("tokens").alias("token"))
        .groupBy("token").agg(F.min("set_key").alias("set_key"), F.max("set_key").alias("other"))
        .where("set_key = other").groupBy("set_key").agg(F.count("*").alias("alone"))
    )
    classes = profile.where("n_shingles > 0").groupBy("set_key").agg(
        F.min("doc_id").alias("first_id"), F.max("n_shingles").alias("n")
    )
    open_sets = materialize(
        classes.join(alone, "set_key", "left")
        .where(f"100 * (n - coalesce(alone, 0)) >= {percent} * n")
        .select("first_id", "set_key"),
        "open-sets",
    )
    texts = docs.join(
        small_side(open_sets.select(F.col("first_id")).distinct()), F.col("doc_id").eqNullSafe(F.col("first_id")), "left_semi"
    )
    return (
        _set_table(texts, size, 1.0)
        .join(open_sets.select("set_key"), "set_key", "left_semi")
        .groupBy("set_key").agg(F.max("n_shingles").alias("n"), F.first("tokens").alias("tokens"))
    )


def _rare_tokens(sets: DataFrame, percent: int) -> DataFrame:
    """(set_key, n, shared, token): of each set that may still link, its rarest tokens.

    ``shared`` counts its tokens that another set has too. Tokens are ranked by the number
    of sets that have them; a set keeps as many as a link may lack, and one more.
    """
    cells = sets.select("set_key", "n", F.explode("tokens").alias("token"))
    spread = cells.groupBy("token").agg(F.count("*").alias("df")).where("df > 1")
    ranked = (
        cells.join(spread, "token").groupBy("set_key", "n")
        .agg(F.sort_array(F.collect_list(F.struct("df", "token"))).alias("ranked"))
        .withColumn("shared", F.size("ranked").cast("bigint"))
        .where(f"100 * shared >= {percent} * n")
    )
    keep = F.expr(f"cast((100 - {percent}) * n div 100 + 1 - (n - shared) as int)")
    return ranked.select("set_key", "n", "shared", F.explode(F.slice("ranked", 1, keep)).alias("t")).select(
        "set_key", "n", "shared", F.col("t.token").alias("token")
    )


def _leader_links(rare: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) of sets with the leader b of one of their rare tokens: the set with the fewest tokens of its own."""
    leaders = rare.groupBy("token").agg(F.min(F.struct(F.expr("n - shared").alias("own"), "set_key", "n")).alias("l"))
    pairs = (
        rare.join(leaders, "token").where("set_key != l.set_key").where(_may_link("n", "l.n", percent))
        .select(F.col("set_key").alias("a"), F.col("l.set_key").alias("b")).distinct()
    )
    return _linked_pairs(pairs, sets, percent)


def _cross_links(rare: DataFrame, groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between sets of different groups, found through the token-group matrix."""
    members = materialize(
        rare.groupBy("set_key", "n", "shared").agg(F.collect_list("token").alias("rare"))
        .join(groups, "set_key", "left")
        .select("set_key", "n", "shared", "rare", F.coalesce("group", "set_key").alias("group")),
        "members",
    )
    rows = (
        members.select("group", "n", "shared", F.explode("rare").alias("token")).groupBy("token", "group")
        .agg(F.min("n").alias("low"), F.max("n").alias("high"), F.max("shared").alias("shared"))
    )
    # Two groups are candidates if a pair of members could reach the overlap that a link needs.
    near = (
        rows.alias("x").join(rows.alias("y"), "token").where("x.group < y.group")
        .where(f"100 * x.high >= {percent} * y.low and 100 * y.high >= {percent} * x.low")
        .where(f"(100 + {percent}) * least(x.shared, y.shared) >= {percent} * (x.low + y.low)")
        .select(F.col("x.group").alias("x"), F.col("y.group").alias("y")).distinct()
    )
    sizes = members.groupBy("group").agg(F.count("*").alias("size"), F.min("n").alias("low"), F.min("set_key").alias("member"))
    near = materialize(
        near.join(sizes.select(F.col("group").alias("x"), F.struct("size", "low", F.col("group").alias("id"), "member").alias("gx")), "x")
        .join(sizes.select(F.col("group").alias("y"), F.struct("size", "low", F.col("group").alias("id"), "member").alias("gy")), "y")
        .select(F.least("gx", "gy").alias("asks"), F.greatest("gx", "gy").alias("of")),
        "near-groups",
    )
    # A group of one is its own union: compare its member at once. That need not be the set the group is named after,
    # which may have joined another group. Else the smaller group's members ask the larger's matrix row.
    single = near.where("of.size = 1").select(F.col("asks.member").alias("a"), F.col("of.member").alias("b"))
    asked = near.where("of.size > 1").select(F.col("asks.id").alias("group"), F.col("of.id").alias("other"), F.col("of.low").alias("low"))
    tokens = members.select("set_key", "group", "n").join(sets.select("set_key", "tokens"), "set_key")
    matrix = (
        tokens.join(asked.select(F.col("other").alias("group")).distinct(), "group", "left_semi")
        .select(F.col("group").alias("other"), F.explode("tokens").alias("token")).distinct()
    )
    opened = (
        tokens.join(asked, "group").select("set_key", "other", "n", "low", F.explode("tokens").alias("token"))
        .join(matrix, ["other", "token"]).groupBy("set_key", "other", "n", "low").agg(F.count("*").alias("overlap"))
        .where(f"100 * overlap >= {percent} * n and (100 + {percent}) * overlap >= {percent} * (n + low)")
    )
    opened = materialize(opened, "open-groups")
    pairs = (
        opened.alias("x").join(members.alias("y"), F.expr("x.other = y.group")).where(_may_link("x.n", "y.n", percent))
        .where(f"(100 + {percent}) * least(x.overlap, y.shared) >= {percent} * (x.n + y.n)")
        .select(F.col("x.set_key").alias("a"), F.col("y.set_key").alias("b"))
    )
    pairs = materialize(single.union(pairs), "open-pairs")
    return _linked_pairs(pairs, sets, percent)


def near_duplicate_components(
    documents: DataFrame, size: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """(doc_id, n_shingles, component_id) for each row of ``documents``.

    Words are runs of characters other than ASCII white space, with A-Z lower-cased.
    ``n_shingles`` is the number of distinct runs of ``size`` words; a shorter text counts
    as one run. ``component_id`` is the smallest id reachable over links, the row's own
    included. A null or wordless text has no runs and no links. Rows with a null id keep
    it; their component is null unless a linked row has an id. Equal rows, and rows that
    share an id, stay separate rows. An empty table gives an empty table. Other columns
    are ignored.
    """
    docs = documents.select(F.col(id_column).cast("bigint").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    # A slice wide enough that a set without links nearly always shows more lonely tokens than a link may lack.
    profile = materialize(_set_table(docs, size, min(1.0, (100 - percent) / 60)), "sets")
    sets = materialize(_candidate_sets(profile, docs, size, percent), "candidate-sets")
    rare = materialize(_rare_tokens(sets, percent), "rare-tokens")
    stars = materialize(_leader_links(rare, sets, percent), "leader-links")
    groups = stars.groupBy(F.col("a").alias("set_key")).agg(F.min("b").alias("group"))
    links = stars.union(_cross_links(rare, groups, sets, percent))
    roots = connected_components(links)
    joined = profile.select("doc_id", "n_shingles", "set_key").join(roots, F.col("set_key") == F.col("node"), "left")
    joined = joined.withColumn("component", F.coalesce("component", "set_key"))
    first = joined.where("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return joined.join(first, "component", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    )
