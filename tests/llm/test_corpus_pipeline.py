"""Each stage of the corpus pipeline on odd rows. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string, `row` int"
WORDS = (
    "the river runs past old houses and a small market where people buy bread fruit cheese every morning before work "
    "children walk along narrow streets while their parents open shops clean windows talk about weather news music"
).split()


def prose(seed: int, n: int = 80) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


def table(spark, rows):
    return spark.createDataFrame([(i, t, "en", "web", len(t or ""), "x", 1) for i, t in rows], SCHEMA)


def contents(df):
    return sorted(((r.doc_id, r.text) for r in df.collect()), key=str)


@pytest.mark.parametrize("stage", [corpus_pipeline.known_language, corpus_pipeline.good_quality])
def test_filters_judge_row_by_row(spark, stage):
    clean = [(1, prose(1)), (1, prose(2)), (None, prose(3)), (None, prose(3)), (4, prose(4)), (4, prose(4))]
    docs = table(spark, [*clean, (5, None), (6, ""), (7, "12 34"), (None, None)])
    kept = stage(spark, docs, "")
    assert kept.columns == docs.columns and contents(kept) == sorted(clean, key=str)
    assert {(r.score, r.row, r.lang) for r in kept.collect()} == {("x", 1, "en")}


def test_one_of_each_group_of_copies_stays(spark):
    copy = prose(1, 300)
    rows = [(1, copy), (2, copy + " end"), (2, prose(2)), (None, copy), (None, copy), (3, prose(3)), (3, prose(3)), (None, prose(4))]
    docs = table(spark, rows)
    kept = corpus_pipeline.no_near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    texts = sorted(t.removesuffix(" end") for _, t in contents(kept))
    assert texts == sorted([copy, prose(2), prose(3), prose(4)])


def test_empty_table(spark):
    docs = table(spark, [(1, "x")]).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, "").count() == 0


def test_all_stages(spark, tmp_path):
    table(spark, [(i, prose(i)) for i in range(30)] + [(30, prose(0)), (31, None)]).write.parquet(f"{tmp_path}/documents.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert len({p.doc_id for p in pieces}) == 30 and {0, 30} - {p.doc_id for p in pieces}
