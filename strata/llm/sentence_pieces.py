"""SentencePiece encoding and decoding as a relational lattice.

No piece reaches over two neighbouring characters that stand side by side in none, so texts are
cut there, and each distinct word of a corpus is encoded once. Its lattice is a table: every substring up to the longest
piece's length, equi-joined with the piece table. The edges of a word are grouped, and a fold
over them finds its pieces:

* for a ``unigram`` table, a Viterbi fold keeps the best path to each position, ties to the longest last piece;
* for a ``bpe`` table the best path is not what the model means. There the fold joins, at
  each step, the two neighbours whose union is the best piece left.

Characters without a piece fall back to their UTF-8 bytes. Documents then look their words
up: the most frequent ones in a broadcast table, in numpy, and only the rare rest by a join.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.arrow_text import slices, span_hashes, utf8
from strata.llm.scratch import bound_batches, materialize

#: Most distinct words that are sent to every worker, about 20 bytes each.
BROADCAST_WORDS = 5_000_000
#: Distinct words whose lattices one task groups in memory.
WORDS_PER_TASK = 50_000
_GROUPS_IN_MEMORY = "spark.sql.objectHashAggregate.sortBased.fallbackThreshold"
#: Longest word whose cuts fit into the bits of a long. Longer ones are merged with a heap.
LONGEST_IN_BITS = 62
SPACE = "▁"


def piece_table(spark: SparkSession, model: str) -> DataFrame:
    """(piece, id, score) of a SentencePiece file's ordinary pieces, and its 256 bytes as ``<0x00>`` to ``<0xFF>``."""
    import sentencepiece

    m = sentencepiece.SentencePieceProcessor(model_file=model)
    rows = [
        (m.id_to_piece(i), i, float(m.get_score(i)))
        for i in range(m.get_piece_size())
        if not (m.is_control(i) or m.is_unknown(i) or m.is_unused(i))
    ]
    return spark.createDataFrame(rows, "piece string, id int, score double")


#: Codes from here on are characters without a piece: this number plus the code point.
_UNKNOWN = 1 << 21
#: An edge of a BPE lattice in one long: rank (the best first), start, length and code.
_EDGE = "shiftleft(rank, 34) | shiftleft(bigint(s), 28) | shiftleft(bigint(e - s), 22) | code"
_START, _LENGTH = "int(shiftright(x, 28) & 63)", "int(shiftright(x, 22) & 63)"
#: The places from an edge's start to its end, and these two alone, as bits.
_SPAN = f"named_struct('edge', x, 'span', shiftleft(shiftleft(2L, {_LENGTH}) - 1, {_START}), 'ends', shiftleft(shiftleft(1L, {_LENGTH}) + 1, {_START}))"
#: One array element names a value that the lambda uses more than once, so it is computed once.
_MERGE = f"""
    transform(array(transform(edges, x -> {_SPAN})), spans ->
        transform(array(
            transform(array(filter(spans, j -> bit_count(j.span) > 2)), joins ->
                aggregate(sequence(1, length(word)), ~shiftleft(-1L, length(word) + 1), (cuts, k) -> coalesce(
                    transform(
                        array(array_min(filter(joins, j -> bit_count(cuts & j.span) = 3 and (cuts & j.ends) = j.ends))),
                        j -> (cuts & ~j.span) | j.ends)[0],
                    cuts)))[0]
        ), cuts -> transform(
            array_sort(transform(
                filter(spans, j -> bit_count(cuts & j.span) = 2 and (cuts & j.ends) = j.ends),
                j -> named_struct('ends', j.ends & -j.ends, 'code', int(j.edge & 4194303)))),
            j -> j.code))[0])[0]
"""
#: Viterbi: for each position the best path's score, minus the place it comes from, and the code on the way.
_REACH = """
    aggregate(sequence(1, length(word)), array(named_struct('score', 0D, 'back', 0, 'code', 0)), (best, e) -> concat(best, array(array_max(
        transform(filter(edges, x -> x.e = e), x -> named_struct('score', best[x.s].score + x.score, 'back', -x.s, 'code', x.code))))))
"""
_PATH = f"""
    transform(array({_REACH}), reach ->
        aggregate(sequence(1, length(word)), named_struct('at', length(word), 'codes', cast(array() as array<int>)), (path, k) -> if(path.at = 0, path,
            named_struct('at', -reach[path.at].back, 'codes', concat(array(reach[path.at].code), path.codes))), path -> path.codes))[0]
"""
#: The UTF-8 bytes of code point c.
_BYTES = """
    case when c < 128 then array(c)
         when c < 2048 then array(192 + shiftright(c, 6), 128 + (c & 63))
         when c < 65536 then array(224 + shiftright(c, 12), 128 + (shiftright(c, 6) & 63), 128 + (c & 63))
         else array(240 + shiftright(c, 18), 128 + (shiftright(c, 12) & 63), 128 + (shiftright(c, 6) & 63), 128 + (c & 63)) end
"""


def encode_words(words: DataFrame, pieces: DataFrame, kind: str = "bpe") -> DataFrame:
    """(word, ids) for each distinct, non-empty ``word``, in which spaces are written as U+2581.

    ``pieces`` is a vocabulary of at most 2 ** 21 pieces: bounded, so it is broadcast.
    """
    rows = pieces.collect()
    raw = {r["piece"]: r["id"] for r in rows if _is_byte(r["piece"])}
    usual = sorted((r for r in rows if not _is_byte(r["piece"])), key=lambda r: (-r["score"], r["id"]))
    longest = max(len(r["piece"]) for r in usual)
    ranks = {score: k for k, score in enumerate(dict.fromkeys(r["score"] for r in usual))}
    table = pieces.sparkSession.createDataFrame(
        [(r["piece"], r["id"], ranks[r["score"]], r["score"]) for r in usual], "piece string, id int, rank bigint, score double"
    )
    short = words.where(F.length("word") <= LONGEST_IN_BITS) if kind == "bpe" else words
    # Every bounded substring; its place is kept, so equal substrings of a word stay apart.
    spots = short.select("word", F.explode(F.expr("sequence(0, length(word) - 1)")).alias("s"))
    parts = spots.withColumn("e", F.explode(F.expr(f"sequence(s + 1, least(length(word), s + {longest}))"))).withColumn(
        "piece", F.expr("substring(word, s + 1, e - s)")
    )
    found = parts.join(F.broadcast(table), "piece", "left").where("id is not null or e = s + 1").select(
        "word", "s", "e", F.expr("coalesce(rank, 0L)").alias("rank"), F.expr("coalesce(score, -1000D)").alias("score"),
        F.expr(f"coalesce(id, {_UNKNOWN} + ascii(piece))").alias("code"),
    )
    edge = F.expr(_EDGE) if kind == "bpe" else F.struct("s", "e", "code", "score")
    lattice = found.groupBy("word").agg(F.collect_list(edge).alias("edges"))
    codes = lattice.select("word", F.expr(_MERGE if kind == "bpe" else _PATH).alias("codes"))
    byte_ids = f"array({', '.join(str(raw.get(f'<0x{b:02X}>', 0)) for b in range(256))})"
    ids = F.expr(f"""
        if(exists(codes, c -> c >= {_UNKNOWN}),
           flatten(transform(codes, x -> if(x < {_UNKNOWN}, array(x), transform(
               transform(array(x - {_UNKNOWN}), c -> {_BYTES})[0], b -> {byte_ids}[b])))),
           codes)
    """)
    encoded = codes.select("word", ids.alias("ids"))
    if kind != "bpe":
        return encoded
    known = {r["piece"]: (ranks[r["score"]], r["id"]) for r in usual}
    shared = words.sparkSession.sparkContext.broadcast((known, [raw.get(f"<0x{b:02X}>", 0) for b in range(256)], longest))

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_merge_long(word, *shared.value) for word in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int32()))], names=["word", "ids"])

    long = words.where(F.length("word") > LONGEST_IN_BITS).select("word")
    return encoded.unionByName(long.mapInArrow(merge, "word string, ids array<int>"))


def _is_byte(piece: str) -> bool:
    return len(piece) == 6 and piece.startswith("<0x")


def _merge_long(word: str, known: dict[str, tuple[int, int]], byte_ids: list[int], longest: int) -> list[int]:
    """The same merges for a word of any length, in n log n steps: a heap holds the possible ones."""
    n = len(word)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))  # where the piece at a place ends, and the one before begins
    alive = [True] * n
    heap: list[tuple[int, int, int, int]] = []

    def offer(s: int) -> None:
        middle = after[s]
        if middle < n and after[middle] - s <= longest and (piece := known.get(word[s : after[middle]])):
            heapq.heappush(heap, (piece[0], s, middle, after[middle]))

    for s in range(n - 1):
        offer(s)
    while heap:
        _, s, middle, e = heapq.heappop(heap)
        if not (alive[s] and after[s] == middle and after[middle] == e):
            continue
        alive[middle], after[s] = False, e
        if e < n:
            before[e] = s
        offer(s)
        if s:
            offer(before[s])
    ids = []
    for s in range(n):
        if alive[s]:
            piece = known.get(word[s : after[s]])
            ids.extend([piece[1]] if piece else (byte_ids[b] for b in word[s].encode()))
    return ids


def _marked(text: Column) -> Column:
    """The text as the pieces see it: a space before it, and spaces as U+2581."""
    return F.when(F.length(text) > 0, F.concat(F.lit(SPACE), F.replace(text, F.lit(" "), F.lit(SPACE))))


def encode_documents(
    documents: DataFrame, pieces: DataFrame, kind: str = "bpe", most: int = BROADCAST_WORDS,
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """(doc_id, ids) for each row of ``documents``, equal to what the SentencePiece library gives.

    A null or empty text has no ids. Rows may repeat, ids may be null, an empty table gives an
    empty table, and other columns are ignored.
    """
    docs = documents.select(F.col(id_column).cast("bigint").alias("doc_id"), _marked(F.col(text_column).cast("string")).alias("text"))
    rows = pieces.select("piece", "id").collect()
    neighbours = documents.sparkSession.sparkContext.broadcast(_neighbours([r["piece"] for r in rows if not _is_byte(r["piece"])]))
    id_type = np.min_scalar_type(max((r["id"] for r in rows), default=0))

    def distinct_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column(0))
            for a, b in slices(offsets):
                part = data[offsets[a] : offsets[b]]
                starts, ends, _ = _word_spans(part, offsets[a : b + 1] - offsets[a], *neighbours.value)
                first = np.unique(span_hashes(part, starts, ends), return_index=True)[1]
                yield pa.RecordBatch.from_arrays([_texts(part, starts[first], ends[first])], names=["word"])

    bound_batches(documents.sparkSession)
    counted = docs.select("text").mapInArrow(distinct_words, "word string").groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    words = materialize(counted.select("word", F.length(F.bin("n")).alias("bits")), "words")
    sizes = {r["bits"]: r["count"] for r in words.groupBy("bits").count().collect()}  # at most 64 rows
    least, frequent = max(sizes, default=0) + 1, 0
    while least > 1 and frequent + sizes.get(least - 1, 0) <= most:
        least -= 1
        frequent += sizes.get(least, 0)
    shared = documents.sparkSession.sparkContext.broadcast(
        _table(_lexicon(words.where(F.col("bits") >= least), frequent, pieces, kind), id_type)
    )

    def look_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, first, size, flat = shared.value
        for batch in batches:
            data, offsets = utf8(batch.column(1))
            for a, b in slices(offsets):
                part, at = data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
                starts, ends, borders = _word_spans(part, at, *neighbours.value)
                keys, which = np.unique(span_hashes(part, starts, ends), return_inverse=True)
                place = np.searchsorted(known[:-1], keys)
                place = np.where(known[place] == keys, place, len(known) - 1)[which]  # the last place has no ids
                n = size[place].astype(np.int64)
                total = np.concatenate(([0], np.cumsum(n)))
                found = flat[np.repeat(first[place] - total[:-1], n) + np.arange(total[-1])].astype(np.int32)
                rare = np.flatnonzero(place == len(known) - 1)
                before = np.searchsorted(rare, borders).astype(np.int32)
                # A run of ids begins with each document and after each rare word.
                cuts = np.sort(np.concatenate((borders[:-1], rare)))
                runs = pa.ListArray.from_arrays(pa.array(np.append(total[cuts], total[-1]).astype(np.int32)), pa.array(found))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0)[a:b],
                        pa.ListArray.from_arrays(pa.array(before + np.arange(len(before), dtype=np.int32)), runs),
                        pa.ListArray.from_arrays(pa.array(before), _texts(part, starts[rare], ends[rare])),
                    ],
                    names=["doc_id", "runs", "rare"],
                )

    found = docs.mapInArrow(look_up, "doc_id bigint, runs array<array<int>>, rare array<string>")
    if least == 1:
        return found.select("doc_id", F.expr("runs[0]").alias("ids"))
    rest = words.where(F.col("bits") < least)
    return _joined(found, _lexicon(rest, sum(sizes.values()) - frequent, pieces, kind))


def _lexicon(words: DataFrame, n: int, pieces: DataFrame, kind: str) -> DataFrame:
    """(word, ids) of ``n`` distinct words, as a scratch table. Each task has so few words that it
    groups their edges in memory; by default Spark sorts them on disk from 128 words on."""
    conf = words.sparkSession.conf
    before = conf.get(_GROUPS_IN_MEMORY)
    conf.set(_GROUPS_IN_MEMORY, str(4 * WORDS_PER_TASK))
    try:
        spread = words.select("word").repartition(max(1, -(-n // WORDS_PER_TASK)), "word")
        return materialize(encode_words(spread, pieces, kind), "lexicon")
    finally:
        conf.set(_GROUPS_IN_MEMORY, before)


def _table(lexicon: DataFrame, id_type: np.dtype) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sorted hashes of the words, where each one's ids begin, how many it has, and all ids.
    A last entry without ids stands for unknown words."""

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column(0))
            size = pc.list_value_length(batch.column(1)).to_numpy(zero_copy_only=False).astype(np.int32)
            found = span_hashes(data, offsets[:-1], offsets[1:]), size, batch.column(1).flatten().to_numpy().astype(id_type)
            yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in found], names=["keys", "sizes", "ids"])

    packed = lexicon.select("word", "ids").mapInArrow(pack, "keys binary, sizes binary, ids binary").toArrow()
    keys, size, flat = (
        np.concatenate([np.zeros(0, kind), *(np.frombuffer(x.as_buffer(), kind) for x in packed.column(i))])
        for i, kind in enumerate((np.uint64, np.int32, id_type))
    )
    order = np.argsort(keys)
    first = np.cumsum(size) - size
    return np.append(keys[order], np.uint64(0)), np.append(first[order], 0).astype(np.int32), np.append(size[order], np.int32(0)), flat


def _neighbours(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A class for each code point, and for each two classes whether a piece has them side by side.

    Characters of no longer piece have class 0. Vocabularies with very many characters share classes,
    which only leaves some texts uncut.
    """
    longer = [p for p in pieces if len(p) > 1]
    classes = np.zeros(0x110000, dtype=np.uint16)
    for k, c in enumerate(sorted({c for p in longer for c in p})):
        classes[ord(c)] = 1 + k % 4095
    together = np.zeros((int(classes.max()) + 1,) * 2, dtype=bool)
    for a, b in {p[i : i + 2] for p in longer for i in range(len(p) - 1)}:
        together[classes[ord(a)], classes[ord(b)]] = True
    return classes, together


def _texts(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The spans of UTF-8 bytes as an Arrow text column."""
    size = ends - starts
    total = np.concatenate(([0], np.cumsum(size)))
    flat = data[np.repeat(starts - total[:-1], size) + np.arange(total[-1])]
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(total.astype(np.int32)), pa.py_buffer(flat))


def _word_spans(data: np.ndarray, offsets: np.ndarray, classes: np.ndarray, together: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where words begin and end, and the number of words before each document. Words are cut where no piece can reach over."""
    at = np.flatnonzero((data & 0xC0) != 0x80)
    kinds = classes[np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), dtype=np.uint32)].astype(np.int32)
    begins = np.ones(len(at), dtype=bool)
    begins[1:] = ~together.ravel()[kinds[:-1] * len(together) + kinds[1:]]
    borders = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[np.searchsorted(at, borders)] = True
    starts = at[begins]
    return starts, np.append(starts[1:], len(data))[: len(starts)], np.searchsorted(starts, offsets)


def _joined(found: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Put the ids of rare words between the runs of ids around them."""
    rows = materialize(found.withColumn("row", F.monotonically_increasing_id()), "rows")
    words = rows.select("row", F.posexplode("rare").alias("at", "word"))
    ids = words.join(lexicon, "word").groupBy("row").agg(F.sort_array(F.collect_list(F.struct("at", "ids"))).alias("found"))
    return rows.drop("rare").join(ids, "row", "left").select(
        "doc_id", F.expr("if(found is null, runs[0], flatten(concat(transform(found, (f, i) -> concat(runs[i], f.ids)), array(runs[size(runs) - 1]))))").alias("ids")
    )


def decode_documents(encoded: DataFrame, pieces: DataFrame) -> DataFrame:
    """(doc_id, n_pieces, ids_crc32, text) from (doc_id, ids).

    The text is the encoded one, but null comes back as empty and U+2581 as a space.
    """
    rows = sorted((r["id"], r["piece"]) for r in pieces.collect())
    raw = [bytes([int(p[3:5], 16)]) if p.startswith("<0x") and len(p) == 6 else p.replace(SPACE, " ").encode() for _, p in rows]
    size = np.array([len(x) for x in raw], dtype=np.int64)
    shared = encoded.sparkSession.sparkContext.broadcast(
        (np.array([i for i, _ in rows]), np.cumsum(size) - size, size, np.frombuffer(b"".join(raw), dtype=np.uint8))
    )

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, start, size, flat = shared.value
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                texts, sums, counts = [], [], []
                for ids in (x.values.to_numpy() for x in part.column(1)):
                    place = np.searchsorted(known, ids)
                    n = size[place]
                    total = np.concatenate(([0], np.cumsum(n)))
                    found = flat[np.repeat(start[place] - total[:-1], n) + np.arange(total[-1])]
                    texts.append(found[1:].tobytes().decode("utf-8", errors="replace"))
                    sums.append(zlib.crc32(ids.astype("<u4").tobytes()))
                    counts.append(len(ids))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(counts, pa.int64()), pa.array(sums, pa.int64()), pa.array(texts, pa.string())],
                    names=["doc_id", "n_pieces", "ids_crc32", "text"],
                )

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id bigint, n_pieces bigint, ids_crc32 bigint, text string")


def round_trip(documents: DataFrame, pieces: DataFrame, kind: str = "bpe") -> DataFrame:
    """Encode and decode all documents: doc_id, n_pieces, ids_crc32 and text_crc32, the decoded text's checksum."""
    decoded = decode_documents(encode_documents(documents, pieces, kind), pieces)
    return decoded.select("doc_id", "n_pieces", "ids_crc32", F.crc32(F.encode("text", "utf-8")).alias("text_crc32"))
