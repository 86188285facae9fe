"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts n-grams over all labelled documents in Spark; only one count per label and
bucket reaches the driver. The log-probability matrix is broadcast, and whole Arrow batches
are scored in numpy.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.arrow_text import slices, utf8
from strata.llm.bpe import LETTER, character_classes

#: Buckets for n-grams of 1 to 3 characters.
BUCKETS = 1 << 16
UNDETERMINED = "und"
_MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35], dtype=np.uint32)


@dataclass(frozen=True)
class LanguageModel:
    """Labels in order, their log priors, and a (labels x buckets) matrix of log probabilities."""

    labels: list[str]
    priors: np.ndarray
    weights: np.ndarray


def _grams(chars: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """For sizes 1 to 3, the bucket of the n-gram that begins at each character."""
    total = np.zeros(len(chars), dtype=np.uint32)
    for k in range(3):
        total = total[: len(chars) - k] * np.uint32(31) + (chars[k:] + np.uint32(k + 1)) * _MULTIPLIERS[k]
        yield k + 1, ((total ^ (total >> np.uint32(15))) * np.uint32(0x2C1B3C6D)) >> np.uint32(16)


def _texts(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Ranges of documents with their characters and the offsets between them."""
    data, offsets = utf8(column)
    for first, last in slices(offsets):
        part = data[offsets[first] : offsets[last]]
        ends = np.concatenate(([0], np.cumsum((part & 0xC0) != 0x80)))[offsets[first : last + 1] - offsets[first]]
        yield first, last, np.frombuffer(part.tobytes().decode("utf-8").encode("utf-32-le"), dtype=np.uint32), ends


def train_language_model(labelled: DataFrame, text_column: str = "text", label_column: str = "lang") -> LanguageModel:
    """Fit on every row with a text and a label. The driver receives labels x buckets counts."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, tuple[int, np.ndarray]] = {}
        for batch in batches:
            names = batch.column(1).to_pylist()
            for first, last, chars, ends in _texts(batch.column(0)):
                owned = np.array(names[first:last], dtype=object)
                lengths = np.diff(ends)
                for name in set(owned.tolist()):
                    mine = np.repeat(owned == name, lengths)
                    n, total = seen.get(name, (0, np.zeros(BUCKETS, dtype=np.int64)))
                    for size, grams in _grams(chars):
                        total = total + np.bincount(grams[mine[: len(grams)]], minlength=BUCKETS)
                    seen[name] = n + int((owned == name).sum()), total
        for name, (n, total) in seen.items():
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * (len(at) + 1), pa.string()), pa.array(np.append(at, -1)), pa.array(np.append(total[at], n))],
                names=["label", "bucket", "n"],
            )

    rows = labelled.select(F.col(text_column).cast("string"), F.col(label_column).cast("string")).dropna()
    counts = rows.mapInArrow(count, "label string, bucket bigint, n bigint").groupBy("label", "bucket").agg(F.sum("n").alias("n")).toArrow()
    label, bucket, n = (counts.column(k).to_numpy() for k in range(3))
    labels = sorted(set(label.tolist()))
    table = np.zeros((len(labels), BUCKETS + 1))  # the last column counts documents
    table[np.searchsorted(labels, label.astype(str)) if labels else [], bucket] = n
    grams = table[:, :-1] + 0.5
    with np.errstate(divide="ignore"):
        return LanguageModel(
            labels, np.log(table[:, -1] / max(table[:, -1].sum(), 1)),
            np.log(grams / grams.sum(axis=1, keepdims=True)).astype(np.float32),
        )


def predict_language(
    documents: DataFrame, model: LanguageModel, text_column: str = "text", keep: tuple[str, ...] = ("doc_id",)
) -> DataFrame:
    """The columns ``keep``, then lang_pred and score (the label's posterior probability).

    Whole texts are scored. A null text, one without a letter, or a model without labels
    gives ``und`` with score 0. Equal texts get equal results, and ties go to the label that
    comes first. The columns in ``keep`` must not be named lang_pred or score. If the text is
    the last of them, it goes to Python once only.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    kept = len(keep)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in batches:
            picked: list[str] = []
            sure: list[float] = []
            for first, last, chars, ends in _texts(batch.column(batch.num_columns - 1)):
                found = np.tile(m.priors, (last - first, 1)).reshape(last - first, len(m.labels))
                for size, grams in _grams(chars):
                    # Grams that would cross a document's end are left out.
                    a, b = np.minimum(ends[:-1], len(grams)), np.clip(ends[1:] - size + 1, 0, len(grams))
                    for k in range(len(m.labels)):
                        sums = np.concatenate(([0.0], np.cumsum(m.weights[k][grams], dtype=np.float64)))
                        found[:, k] += sums[np.maximum(a, b)] - sums[a]
                letters = np.concatenate(([0], np.cumsum(character_classes()[chars] == LETTER)))
                known = (letters[ends[1:]] > letters[ends[:-1]]) & (len(m.labels) > 0)
                if m.labels:
                    best = found.argmax(axis=1)
                    odds = 1 / np.exp(found - found.max(axis=1, keepdims=True)).sum(axis=1)
                    picked += [m.labels[i] if k else UNDETERMINED for i, k in zip(best.tolist(), known.tolist(), strict=True)]
                    sure += np.where(known, odds, 0.0).tolist()
                else:
                    picked += [UNDETERMINED] * (last - first)
                    sure += [0.0] * (last - first)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:kept], pa.array(picked, pa.string()), pa.array(sure, pa.float64())],
                names=[*keep, "lang_pred", "score"],
            )

    rows = documents.select(*keep)
    columns = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in rows.schema.fields)
    if keep[-1:] != (text_column,):
        rows = documents.select(*keep, F.col(text_column).cast("string").alias("__text"))
    return rows.mapInArrow(score, f"{columns}lang_pred string, score double")


def held_out(id_column: str = "doc_id"):
    """True for a fifth of all ids, chosen by checksum; these never train the model."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % 5 == 0, F.lit(False))
