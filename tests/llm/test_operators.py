"""Training-data operators against brute force, the tokenizer libraries and exact round trips.

All texts, pages and vectors here are made up for the tests.
"""

from __future__ import annotations

import io
import itertools
import os
import random
import re
import zipfile
import zlib

import numpy as np
import pyarrow as pa
import pytest

from strata.llm import bpe, html_text, language_id, neighbours, ngram_join, packing, quality_rules, sentence_pieces, token_files
from strata.llm import url_rules, web_archives
from strata.llm.arrow_text import SPACES, spans

ODD_TEXTS = [
    None, "", " ", "\n\n", "one", "a's 's it's we'll'd 'll '' street\n's", "  lead  trail ", "日本語 テスト。a 😀's", "x " * 3000, "x " * 3000,
    "<|endoftext|> A b\tC",
]


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def odd_documents(spark):
    """Odd rows, repeated rows, and columns whose names operators use themselves."""
    rows = [(i, t, 1, "s") for i, t in enumerate(ODD_TEXTS)] + [(3, "\n\n", 1, "s"), (None, "no id here", 1, None)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, n_shingles int, kept string")


def components(texts: dict[int, str], size: int, percent: int) -> dict[int, int]:
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0d]+", text.lower())
        sets[i] = {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    root = {i: i for i in texts}
    for a, b in itertools.combinations(sorted(texts), 2):
        both, either = len(sets[a] & sets[b]), len(sets[a] | sets[b])
        if both and 100 * both >= percent * either:
            low, high = sorted((root[a], root[b]))
            root = {i: low if r == high else r for i, r in root.items()}
    return root


def test_ngram_join_equals_brute_force(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(60)]
    texts = {}
    for base in range(12):
        source = [rng.choice(words) for _ in range(rng.choice([3, 5, 40, 90]))]
        for _ in range(rng.choice([1, 4, 12])):
            copy = list(source)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts[len(texts)] = " ".join(copy)
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    found = ngram_join.near_duplicate_components(docs, 4, 85).collect()
    assert {r.doc_id: r.component_id for r in found} == components(texts, 4, 85)


def test_ngram_join_follows_chains(spark):
    """Overlapping excerpts, where sets that lead a group link to other leaders."""
    rng = random.Random(1)
    texts = {}
    for chain in range(30):
        at = 0
        for _ in range(20):
            texts[len(texts)] = " ".join(f"c{chain}w{i}" for i in range(at, at + 100))
            at += rng.randrange(3, 8)
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    found = ngram_join.near_duplicate_components(docs, 4, 85).collect()
    assert {r.doc_id: r.component_id for r in found} == components(texts, 4, 85)


def test_ngram_join_odd_rows(spark):
    docs = odd_documents(spark)
    found = {r.doc_id: r for r in ngram_join.near_duplicate_components(docs, 4, 85).collect()}
    assert len(found) == len(ODD_TEXTS) + 1
    assert found[0].n_shingles == 0 and found[0].component_id == 0
    assert found[9].component_id == 8
    assert ngram_join.near_duplicate_components(docs.limit(0)).count() == 0


def test_new_pieces_are_encoded_in_small_groups():
    """A tokenizer's results are much larger than the ids: they must not pile up for a whole batch."""
    asked = []

    def encode(pieces):
        asked.append(len(pieces))
        return [[len(p), int(p)] for p in pieces]

    encoder = bpe.PieceEncoder(lambda data, offsets: spans(~SPACES[data], offsets)[:2], encode)
    texts = [" ".join(map(str, range(k, k + 5000))) for k in (0, 3000, 9000)]
    got = [ids.tolist() for ids in encoder.encode(pa.array(texts))]
    assert got == [[i for w in t.split() for i in (len(w), int(w))] for t in texts]
    assert sum(asked) == 13_000 and max(asked) <= 4096


def test_encoder_forgets_only_rare_pieces(monkeypatch):
    """New pieces never stop coming, so few may be remembered; common ones must not be encoded time and again."""
    monkeypatch.setattr(bpe, "REMEMBERED", 1000)
    asked = []

    def encode(pieces):
        asked.extend(map(int, pieces))
        return [[len(p), int(p)] for p in pieces]

    encoder = bpe.PieceEncoder(lambda data, offsets: spans(~SPACES[data], offsets)[:2], encode)
    rare = [[*range(20), *range(k, k + 300)] for k in range(1000, 7000, 300)]
    returning = [list(range(k, k + 300)) for k in (10_000, 10_300, 10_600) * 2 + (10_900, 10_000)]
    for numbers in rare + returning:
        ids = next(encoder.encode(pa.array([" ".join(map(str, numbers))])))
        assert ids.tolist() == [i for n in numbers for i in (len(str(n)), n)]
        assert len(encoder._keys) <= 1000
        if numbers is rare[-1]:
            assert sorted(asked) == [*range(20), *range(1000, 7000)]


def test_encoding_equals_the_library():
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    plain.encode_special_tokens = True
    got = list(bpe.batch_encoder(tokenizer("byte_bpe_50k.json")).encode(pa.array(ODD_TEXTS)))
    assert [x.tolist() for x in got] == [plain.encode(t or "", add_special_tokens=False).ids for t in ODD_TEXTS]


def test_packing_keeps_every_token_once(spark):
    docs = odd_documents(spark)
    rows = packing.pack_documents(docs, tokenizer("byte_bpe_50k.json"), length=256).collect()
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append((r.start, r.length, r.doc_tokens))
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in by_doc.values():
        assert sum(n for _, n, _ in pieces) in (pieces[0][2], 2 * pieces[0][2])  # one row is there twice
    for pieces in by_sequence.values():
        ends = np.cumsum([0] + [n for _, n in sorted(pieces)])
        assert [at for at, _ in sorted(pieces)] == ends[:-1].tolist() and ends[-1] <= 256
    assert packing.pack_documents(docs.limit(0), tokenizer("byte_bpe_50k.json")).count() == 0


def test_cutting_patterns_hold_the_demand():
    demand = {w: (w * 7919) % 900 for w in range(1, 65)}
    held = dict.fromkeys(demand, 0)
    for copies, pattern in packing.cutting_patterns(demand, 64):
        assert sum(w * n for w, n in pattern.items()) <= 64
        for w, n in pattern.items():
            held[w] += copies * n
    assert held == demand


@pytest.mark.parametrize("n", [0, 1, 65, 65_537])
def test_token_segments_round_trip(n):
    documents = [np.random.default_rng(n).zipf(1.3, n).clip(0, 60_000).astype(np.uint32), np.zeros(1, np.uint32)]
    raw = token_files.encode_segment([7, None], documents)
    keys, found = token_files.decode_segment(raw)
    assert keys == [7, None] and all(np.array_equal(a, b) for a, b in zip(documents, found, strict=True))
    if n > 1:
        first = 8 + int.from_bytes(raw[4:8], "little")  # the first lane's state
        with pytest.raises(ValueError):
            token_files.decode_segment(raw[:first] + bytes([raw[first] ^ 1]) + raw[first + 1 :])


def test_token_files_read_back(spark):
    rows = token_files.token_file_digest(odd_documents(spark), tokenizer("byte_bpe_50k.json")).orderBy("start").collect()
    assert len(rows) == len(ODD_TEXTS) + 2
    assert [r.start for r in rows] == np.cumsum([0] + [r.n_tokens for r in rows])[:-1].tolist()
    empty = next(r for r in rows if r.doc_id == 0)
    assert empty.n_tokens == 1 and empty.ids_crc32 == zlib.crc32(bytes(4))


def test_sentence_pieces_equal_the_library(spark):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=tokenizer("piece_bpe_32k.model"))
    pieces = sentence_pieces.piece_table(spark, tokenizer("piece_bpe_32k.model"))
    long = "".join(random.Random(3).choices("etaoinshr", k=3000))
    texts = [*ODD_TEXTS, "internationalization  of x▁y", "日本語éß1a2b²." * 9, "a" * 61, "a" * 62, long, long[:61] + " " + long[61:120]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    for most in (1000, 0):
        found = dict(sentence_pieces.encode_documents(docs, pieces, most=most).collect())
        assert [found[i] for i in range(len(texts))] == [model.encode(t or "") for t in texts]


def test_only_rare_words_are_joined(spark, monkeypatch):
    """However many distinct words there are, frequent ones are looked up without a shuffle."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=tokenizer("piece_bpe_32k.model"))
    pieces = sentence_pieces.piece_table(spark, tokenizer("piece_bpe_32k.model"))
    texts = [f"often seen {'abcdefgh'[i]}{'qrstuvwx'[i]}zz often" for i in range(8)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartitionByRange(8, "doc_id")
    joined, join = [], sentence_pieces._joined

    def watched(found, lexicon):
        joined.extend(w for r in found.select("rare").collect() for w in r.rare)
        return join(found, lexicon)

    monkeypatch.setattr(sentence_pieces, "_joined", watched)
    found = dict(sentence_pieces.encode_documents(docs, pieces, most=5).collect())
    assert [found[i] for i in range(8)] == [model.encode(t) for t in texts]
    assert joined and not {"▁often", "▁seen"} & set(joined)


def test_viterbi_finds_the_best_path(spark):
    table = [("▁", 0, -3.0), ("a", 1, -2.0), ("b", 2, -2.5), ("ab", 3, -3.0), ("ba", 4, -1.0), ("▁a", 5, -2.0), ("aba", 6, -9.0)]
    pieces = spark.createDataFrame(table, "piece string, id int, score double")
    words = ["▁abab", "▁baab", "▁a", "▁bbba"]
    score = {p: s for p, _, s in table}

    def best(word: str) -> float:
        return 0.0 if not word else max((score[word[:k]] + best(word[k:]) for k in range(1, len(word) + 1) if word[:k] in score), default=-1e9)

    frame = spark.createDataFrame([(w,) for w in words], "word string")
    for word, ids in sentence_pieces.encode_words(frame, pieces, "unigram").collect():
        assert "".join(table[i][0] for i in ids) == word
        assert sum(table[i][2] for i in ids) == pytest.approx(best(word))


def test_quality_counts(spark):
    window = "one two three four five six seven eight "
    docs = spark.createDataFrame([(1, window + "nine\n#a\n#a\n \n" + window), (2, None)], "doc_id bigint, text string")
    rows = {r.doc_id: r for r in quality_rules.quality_verdicts(docs, tokenizer("piece_bpe_32k.model")).collect()}
    assert (rows[1].n_words, rows[1].n_symbols, rows[1].n_dup_lines, rows[1].n_repeat_words) == (19, 2, 1, 16)
    assert rows[1].base_failed and not rows[1].kept
    assert rows[2].n_words == 0 and rows[2].base_failed
    assert quality_rules.quality_verdicts(odd_documents(spark), tokenizer("piece_bpe_32k.model")).count() == len(ODD_TEXTS) + 2


def test_quality_bands_by_language(spark, data_root):
    """On labelled documents that the bands were not set from: most junk goes, hardly any good text."""
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet").select("doc_id", "quality")
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet").join(labels, "doc_id", "left_semi")
    found = quality_rules.quality_verdicts(docs, tokenizer("piece_bpe_32k.model"), language_column="lang").where("not base_failed")
    rows = found.join(labels, "doc_id").select("quality", "kept").collect()
    junk, good = ([r.kept for r in rows if r.quality == q] for q in (0, 1))
    assert sum(junk) < 0.25 * len(junk) and sum(good) > 0.98 * len(good)


def test_language_held_out_accuracy(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    model = language_id.train_language_model(docs.where(~language_id.held_out()))
    found = language_id.predict_language(docs.where(language_id.held_out()), model, keep=("lang",)).where("lang is not null").collect()
    assert sum(r.lang == r.lang_pred for r in found) > 0.95 * len(found)
    odd = {r.doc_id: r.lang_pred for r in language_id.predict_language(odd_documents(spark), model).collect()}
    assert odd[0] == odd[1] == odd[3] == "und" and odd[4] != "und"


def test_packages_round_trip(spark):
    pages = spark.createDataFrame(
        [(5, "http://a.example/", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://b.example/", None), (9, "u", "")], "page_id bigint, url string, html string"
    )
    rows = {r.page_id: r for r in web_archives.archive_pages(pages).collect()}
    assert [rows[i].record_type for i in (2, 3, 5, 9)] == ["response", "response", "revisit", "revisit"]
    assert rows[5].refers_to == 2 and rows[9].refers_to == 3 and rows[5].payload_bytes == 9
    assert rows[3].payload_digest == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"


def test_packages_hold_pages_without_an_id(spark):
    pages = spark.createDataFrame([(1, "u", "a"), (None, "v", "a"), (None, "w", "bc"), (4, "x", "a")], "page_id bigint, url string, html string")
    rows = [(r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in web_archives.archive_pages(pages).collect()]
    assert sorted(rows, key=str) == [(1, 1, "response", None), (4, 1, "revisit", 1), (None, 1, "response", None), (None, 2, "response", None)]


def test_zip_directory_with_wide_fields():
    out = io.BytesIO()
    with zipfile.ZipFile(web_archives._Sink(out), "w") as z:
        with z.open("a", "w", force_zip64=True) as member:
            member.write(b"12345")
        z.writestr("b", b"678")
    raw = out.getvalue()
    found = web_archives.zip_members(lambda at, n: raw[at : at + n], len(raw))
    assert {k: raw[at : at + n] for k, (at, n) in found.items()} == {"a": b"12345", "b": b"678"}


def test_main_text():
    page = """<html><head><title>T</title></head><body><nav><a href=x>Home</a></nav><div class="ad">Buy this now</div>
    <article><h1>A  title</h1><p>Some &amp; more<br>text here.<script>var t="</p>";</script><p>Next<!-- no --> one.</article>
    <div id="comments"><p>Nice article, thanks for it</p></div><footer>&copy; x"""
    assert html_text.main_text(page) == "A title\nSome & more text here.\nNext one."
    assert html_text.main_text(None) == html_text.main_text("<nav>") == ""


def test_main_text_keeps_whole_articles():
    text = " ".join(["This article has enough words to be read as the main text of its page, and then some more."] * 4)
    for page in (
        f'<div class="content right-sidebar"><article><p>{text}</article></div>',
        f'<div class="content right-sidebar"><p>{text}</div>',
        f'<main class="search-results"><p>{text}</main>',
        f'<main><div class="has-sidebar"><article><p>{text}</article></div></main>',
        f'<article><svg class="x"/><p>{text}</p><svg><path/></svg></article>',
        f'<article><button>\n<p>{text}</p><button>Share</button></article>',
        f'<article><svg><svg>a</svg>b</svg><p>{text}</article><script>var unclosed',
        f'<main><article><p>{text}</article><div class="comments"><article><p>Nice one, thanks</article></div></main>',
    ):
        assert html_text.main_text(page) == text, page
    assert html_text.main_text(f"<aside><article><p>{text}</article></aside>") == ""


def test_url_rules(spark):
    urls = ["http://A.net/x", "https://m.example.net/en/1?page=2", "http://x.example.com/fr/3?page=2#t", "notnet/", None, "http://bnet/", "s://org"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    rules = [url_rules.HostRule("block", "net"), url_rules.HostRule("allow", "example.net", "/en/")]
    rows = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judge_urls(pages, rules).collect()}
    assert rows[0] == ("a.net", "/x", "net/", "block")
    assert rows[1] == ("m.example.net", "/en/1", "example.net/en/", "allow")
    assert rows[2] == ("x.example.com", "/fr/3", None, "block")
    assert rows[3] == rows[4] == ("", "", None, "allow")
    assert rows[5][2:] == (None, "allow") and rows[6][:2] == ("org", "")


@pytest.mark.parametrize("common", ["http://a.org/search?x=1", "http://a.org/?q=1"])
def test_url_index_finds_every_match(spark, common):
    """The index against all patterns on all URLs, whichever of a rule's tokens is the rarer one."""
    ends = ["?jsessionid=1", "?a=1&SessionId=2", "?phpsessid=3", "search?seq=1", "search?q=1", "search?a=1&q=", "user/login", "logins", "shop/cart?x",
            "wp-admin/", "a.zip", "a.zip2", "b.exe#c", "?page=3", "?page=x", "?sort=date", "?resort=date"]
    urls = [f"http://x.org/{end}" for end in ends] + [f"https://{host}.x.org/" for host in ("ad", "ads", "ad7", "ads12", "adsl", "bad")]
    urls += [f"{common}{k}" for k in range(40)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    blocked = {r.page_id for r in url_rules.judge_urls(pages, [url_rules.HostRule("allow", "none.example")]).collect() if r.verdict == "block"}
    assert blocked == {k for k, url in enumerate(urls) if any(re.search(r.pattern, url.lower()) for r in url_rules.PATTERN_RULES)}
    assert {urls.index(f"http://x.org/{end}") for end in ("?jsessionid=1", "search?q=1")} <= blocked
    assert {urls.index(f"https://{host}.x.org/") for host in ("ad", "ads", "ad7", "ads12")} <= blocked


def test_neighbours_recall(spark):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((2000, 16)) * rng.uniform(0.5, 2, (2000, 1))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [None] * 16), (5004, [])]
    frame = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>")
    found: dict[int, set[int]] = {}
    for r in neighbours.nearest_neighbours(frame, frame.where("vec_id % 20 = 0"), k=10).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    hits = 0
    for q, near in found.items():
        scores = vectors @ vectors[q]
        scores[q] = -np.inf
        hits += len(near & set(np.argsort(-scores)[:10].tolist()))
    assert len(found) == 100 and hits >= 0.9 * 1000
    assert neighbours.nearest_neighbours(frame.limit(0), frame).count() == 0
