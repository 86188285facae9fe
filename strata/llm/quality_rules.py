"""Quality rules: surface counts of a text, and its fertility under a public tokenizer.

A vocabulary learnt from ordinary text spends few tokens on ordinary text. A document that
needs a token for every character or two, falls back to raw bytes, or draws its tokens too
evenly or too narrowly isn't prose in a language the vocabulary knows. Each script has its
own band for these three measures, and so has each language with labelled documents: how many
characters a token holds differs more between languages than between prose and junk.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.arrow_text import SPACES, code_points, mixed, slices, span_hashes, spans, utf8, window_hashes
from strata.llm.bpe import PieceEncoder

#: Characters that count as symbols.
SYMBOLS = "#*$%&|<>"
#: Words in a window whose repetition counts.
WINDOW = 8


#: From this many tokens on, the entropy of prose hardly grows.
SETTLED_TOKENS = 1024


@dataclass(frozen=True)
class Band:
    """What a text in one script may show. Entropy is the share of its greatest possible value."""

    least_chars_per_token: float
    most_chars_per_token: float
    most_fallback: float
    least_entropy: float


#: Scripts by their first and last code points; the script with the most letters counts.
SCRIPTS = {
    "latin": ((0x41, 0x5A), (0x61, 0x7A), (0xC0, 0x24F), (0x1E00, 0x1EFF)),
    "greek": ((0x370, 0x3FF), (0x1F00, 0x1FFF)),
    "cyrillic": ((0x400, 0x52F),),
    "hebrew": ((0x590, 0x5FF),),
    "arabic": ((0x600, 0x6FF), (0x750, 0x77F)),
    "indic": ((0x900, 0xDFF),),
    "kana": ((0x3040, 0x30FF),),
    "han": ((0x3400, 0x4DBF), (0x4E00, 0x9FFF)),
    "hangul": ((0xAC00, 0xD7A3),),
}
BANDS = {
    "latin": Band(1.3, 12.0, 0.10, 0.615),
    "greek": Band(0.8, 12.0, 0.30, 0.50),
    "cyrillic": Band(1.0, 12.0, 0.20, 0.50),
    "hebrew": Band(0.6, 12.0, 0.60, 0.35),
    "arabic": Band(0.6, 12.0, 0.60, 0.35),
    "indic": Band(0.25, 12.0, 0.95, 0.25),
    "kana": Band(0.4, 12.0, 0.60, 0.35),
    "han": Band(0.3, 12.0, 0.80, 0.30),
    "hangul": Band(0.3, 12.0, 0.90, 0.30),
}
#: For texts in Latin script whose language is known. The least values are those that 99.5 % of 17,242
#: documents labelled good reach (en 10,409, de 2,597, fr 2,477, es 1,759), each measure by itself.
LANGUAGE_BANDS = {
    "en": Band(2.01, 12.0, 0.10, 0.667),
    "de": Band(2.00, 12.0, 0.10, 0.650),
    "fr": Band(1.83, 12.0, 0.10, 0.644),
    "es": Band(1.80, 12.0, 0.10, 0.650),
}
#: For a text without letters of these scripts.
OTHER_BAND = Band(0.25, 12.0, 1.0, 0.25)


@lru_cache(maxsize=1)
def _script_of() -> np.ndarray:
    table = np.zeros(0x110000, dtype=np.uint8)
    for k, ranges in enumerate(SCRIPTS.values()):
        for first, last in ranges:
            table[first : last + 1] = k + 1
    return table


@lru_cache(maxsize=2)
def _word_encoder(model: str) -> tuple[PieceEncoder, np.ndarray]:
    """An encoder of single words for a SentencePiece file, and which of its ids are raw bytes."""
    import sentencepiece

    pieces = sentencepiece.SentencePieceProcessor(model_file=model)
    raw = np.array([pieces.is_byte(i) for i in range(pieces.get_piece_size())])
    return PieceEncoder(
        lambda data, offsets: spans(~SPACES[data], offsets)[:2], lambda words: pieces.encode(words, num_threads=1)
    ), raw


def _per_document(flags: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate(([0], np.cumsum(flags)))[ends])


def _repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur more than once, and which have occurred before."""
    order = np.argsort(keys, kind="stable")
    same = np.concatenate(([False], keys[order][1:] == keys[order][:-1]))
    again, before = np.zeros(len(keys), dtype=bool), np.zeros(len(keys), dtype=bool)
    before[order] = same
    again[order] = same | np.append(same[1:], False)
    return again, before


def surface_counts(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """Per document: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words."""
    solid = ~SPACES[data]
    starts, ends, at = spans(solid, offsets)
    of = np.repeat(np.arange(len(offsets) - 1, dtype=np.uint64), np.diff(at))
    words = span_hashes(data, starts, ends)
    windows = window_hashes(words, WINDOW)
    whole = np.flatnonzero(of[: len(windows)] == of[WINDOW - 1 :]) if len(windows) else np.zeros(0, dtype=np.int64)
    again = whole[_repeats(mixed(windows[whole] + of[whole]))[0]]
    cover = np.zeros(len(words) + WINDOW + 1, dtype=np.int64)
    np.add.at(cover, again, 1)
    np.add.at(cover, again + WINDOW, -1)
    first, last, lines = spans(data != 0x0A, offsets)
    filled = np.concatenate(([0], np.cumsum(solid)))
    owner = np.repeat(np.arange(len(offsets) - 1, dtype=np.uint64), np.diff(lines))
    wordy = filled[last] > filled[first]
    dup = np.zeros(len(first), dtype=bool)
    dup[wordy] = _repeats(mixed(span_hashes(data, first, last) + owner)[wordy])[1]
    symbol = np.zeros(256, dtype=bool)
    symbol[[ord(c) for c in SYMBOLS]] = True
    return {
        "n_words": np.diff(at),
        "word_chars": _per_document(solid & code_points(data), offsets),
        "n_symbols": _per_document(symbol[data], offsets),
        "n_dup_lines": _per_document(dup, lines),
        "n_repeat_words": _per_document(np.cumsum(cover)[: len(words)] > 0, at),
    }


def _fertility(data: np.ndarray, offsets: np.ndarray, chars: np.ndarray, model: str) -> dict[str, np.ndarray]:
    """Per document: chars_per_token, fallback_share, token_entropy and the number of the script."""
    encoder, raw = _word_encoder(model)
    ids, ends = encoder.encode_flat(data, offsets)
    n = np.diff(ends)
    some = np.maximum(n, 1)
    of = np.repeat(np.arange(len(n), dtype=np.uint64), n)
    keys, counts = np.unique((of << np.uint64(32)) | ids, return_counts=True)
    owner = (keys >> np.uint64(32)).astype(np.int64)
    share = counts / some[owner]
    entropy = np.bincount(owner, -share * np.log2(share), minlength=len(n))
    letters = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), dtype=np.uint32)
    at = np.concatenate(([0], np.cumsum(code_points(data))))[offsets]
    script = _script_of()[letters]
    tally = np.stack([_per_document(script == k, at) for k in range(1, len(SCRIPTS) + 1)])
    return {
        "chars_per_token": chars / some,
        "fallback_share": _per_document(raw[ids], ends) / some,
        # Against that of a text whose tokens all differ. Prose stops finding new ones after a while.
        "token_entropy": np.where(n > 1, entropy / np.log2(np.clip(n, 2, SETTLED_TOKENS)), 1.0),
        "script": np.where(tally.sum(axis=0) > 0, tally.argmax(axis=0) + 1, 0),
    }


def quality_verdicts(
    documents: DataFrame, model: str, bands: dict[str, Band] = BANDS, least_words: int = 20, most_repeated: int = 30,
    id_column: str = "doc_id", text_column: str = "text", language_column: str | None = None,
    language_bands: dict[str, Band] = LANGUAGE_BANDS, with_text: bool = False,
) -> DataFrame:
    """One row per document: its surface counts, base_failed, kept, and what the tokenizer shows.

    ``model`` is the path of a SentencePiece file. ``base_failed``: fewer than
    ``least_words`` words, or more than ``most_repeated`` % of them in repeated windows.
    ``kept``: not that, and all measures within the band of the language that ``language_column``
    names if the text is in Latin script, else (also for other languages) of the script. A null or empty text has
    zeros and fails. Equal rows get equal results; an empty table gives an empty table; other
    columns are ignored. The id column comes out as doc_id and may be of any type, also a
    struct of other columns. ``with_text`` adds the text as the last column.
    """
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    limits = [OTHER_BAND, *(bands.get(name, OTHER_BAND) for name in SCRIPTS)]
    names = ["other", *SCRIPTS]
    latin = names.index("latin")
    by_language = {name: len(limits) + k for k, name in enumerate(language_bands)}
    limits += language_bands.values()

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        band = np.array([[b.least_chars_per_token, b.most_chars_per_token, b.most_fallback, b.least_entropy] for b in limits])
        for batch in batches:
            data, offsets = utf8(batch.column(1))
            for first, last in slices(offsets):
                part, at = data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
                found = surface_counts(part, at)
                shown = _fertility(part, at, found["word_chars"], model)
                failed = (found["n_words"] < least_words) | (100 * found["n_repeat_words"] > most_repeated * found["n_words"])
                languages = np.array([by_language.get(x, latin) for x in batch.column(2)[first:last].to_pylist()], dtype=np.int64)
                low, high, fallback, entropy = band[np.where(shown["script"] == latin, languages, shown["script"])].T
                good = (
                    (shown["chars_per_token"] >= low) & (shown["chars_per_token"] <= high)
                    & (shown["fallback_share"] <= fallback) & (shown["token_entropy"] >= entropy)
                )
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[first:last], *(pa.array(found[c].astype(np.int64)) for c in counts),
                     pa.array(failed), pa.array(~failed & good),
                     *(pa.array(shown[c]) for c in ("chars_per_token", "fallback_share", "token_entropy")),
                     pa.array([names[k] for k in shown["script"].tolist()], pa.string()), *[batch.column(1)[first:last]] * with_text],
                    names=["doc_id", *counts, "base_failed", "kept", "chars_per_token", "fallback_share", "token_entropy", "script", *["text"] * with_text],
                )

    language = F.col(language_column) if language_column else F.lit(None)
    rows = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string"), language.cast("string").alias("language"))
    return rows.mapInArrow(
        judge, f"doc_id {rows.schema[0].dataType.simpleString()}, " + "".join(f"{c} bigint, " for c in counts)
        + "base_failed boolean, kept boolean, chars_per_token double, fallback_share double, token_entropy double, script string" + ", text string" * with_text,
    )
