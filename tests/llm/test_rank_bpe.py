"""Byte-level BPE by merge ranks against the tiktoken library. All texts are made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest

from strata.llm import rank_bpe

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _texts() -> list[str | None]:
    rng = random.Random(3)
    signs = "abcdeeest  '.,\n\t09éßжщ中文字😀  -_#"
    mixed = ["".join(rng.choice(signs) for _ in range(rng.randrange(60))) for _ in range(400)]
    long = ["ab" * 4000, "a" * 5001, "".join(rng.choice("acgt") for _ in range(20_000)), "中文" * 1500, "=" * 3000, " " * 999 + "x"]
    return [None, "", " ", "\r\n", "it's we'll'd '' <|endoftext|>", "repeated", "repeated", *mixed, *long]


@pytest.fixture(scope="module")
def ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def library(ranks):
    import tiktoken

    with open(ranks, "rb") as lines:
        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})


def test_ids_equal_the_library(ranks, library):
    texts = _texts()
    found = list(rank_bpe.vocabulary(ranks).encode(pa.array(texts)))
    assert [x.tolist() for x in found] == [library.encode_ordinary(t or "") for t in texts]


def test_queue_gives_the_lowest_rank_with_all_its_positions():
    rng = random.Random(9)
    queue, held = rank_bpe.RankQueue(70_000), {}
    for step in range(3000):
        if held and rng.random() < 0.45:
            rank, positions = queue.pop()
            assert rank == min(held) and sorted(positions.tolist()) == sorted(held.pop(rank))
        else:
            ranks = [rng.choice([5, 255, 256, 65_536, rng.randrange(70_000)]) for _ in range(rng.randrange(4))]
            for rank in ranks:
                held.setdefault(rank, []).append(step)
            queue.push(np.array(ranks, dtype=np.int64), np.full(len(ranks), step))
    while held:
        rank, positions = queue.pop()
        assert rank == min(held) and sorted(positions.tolist()) == sorted(held.pop(rank))
    assert queue.pop() is None


def test_every_token_is_what_its_bytes_merge_to(ranks):
    """The queue joins whole buckets, which needs a vocabulary made by merges."""
    with open(ranks, "rb") as lines:
        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    ids, count = rank_bpe.MergeTable(table).encode(list(table))
    assert (count == 1).all() and ids.tolist() == list(table.values())


def test_round_trip_of_odd_rows(spark, ranks, library):
    texts = _texts()[:40]
    rows = [(i, t, "ids", 1) for i, t in enumerate(texts)] + [(None, "no id", None, None), (5, "repeated", "ids", 1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, ids string, n_tokens int")
    found = sorted((r.doc_id or -1, r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in rank_bpe.round_trip(docs, ranks).collect())
    wanted = []
    for doc_id, text, _, _ in rows:
        ids = library.encode_ordinary(text or "")
        named = ",".join(map(str, ids)).encode()
        wanted.append((doc_id or -1, len(ids), hashlib.sha256(named).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest()))
    assert found == sorted(wanted)
    assert rank_bpe.round_trip(docs.limit(0), ranks).count() == 0


def test_texts_come_back(spark, ranks):
    texts = _texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    back = rank_bpe.decode_ids(rank_bpe.encode_texts(docs, ranks), ranks).collect()
    assert {r.doc_id: r.text for r in back} == {i: t or "" for i, t in enumerate(texts)}
