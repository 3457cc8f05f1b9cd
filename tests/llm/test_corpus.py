"""Corpus operators against plain versions, over small texts made up for the tests."""

from __future__ import annotations

import os
import random
import re
import zlib
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from batchgate.llm.decontamination import benchmark_passages
from batchgate.llm.language import identify_languages, train_trigrams
from batchgate.llm.personal_data import personal_data
from batchgate.llm.quality import score_quality, train_quality
from batchgate.llm.repeated_lines import drop_repeated_lines
from batchgate.llm.similar_texts import similar_texts
from batchgate.llm.similar_vectors import similar_vectors
from batchgate.llm.subwords import encode_texts
from batchgate.llm.token_files import ByteTokens, pack, read_token_files, unpack, write_token_files
from batchgate.llm.url_rules import judge_urls

LINE = "This line is long enough to count, and stands in many documents."


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


@pytest.fixture(scope="module")
def texts() -> list[tuple[int, str | None]]:
    """Near copies, exact copies, shared lines, a very long text, and texts that are null, empty or blank."""
    rng = random.Random(5)
    words = [a + b for a in ("ka", "lo", "né", "Ri", "tu", "漢") for b in ("ba", "do", "fi", "gu", "x1")]
    base = [rng.choice(words) for _ in range(120)]
    rows: list[str | None] = [None, "", " \t\n ", "One", "one", " ".join(base), " ".join(base)]
    for edits in range(1, 25):
        copy = list(base)
        for _ in range(edits):
            copy[rng.randrange(len(copy))] = rng.choice(words) + "y"
        rows.append(" ".join(copy) + f"\n  {LINE.upper() if edits % 2 else LINE}\t\nend")
    rows += [" ".join(rng.choice(words) for _ in range(n)) for n in (2, 15, 300, 4000)]
    rows += ["".join(rng.choice("abcdefin") for _ in range(9000)), "a  b ▁ c d\n\n \x00 <|endoftext|> it's 12,5"]
    return list(enumerate(rows))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", 0) for i, t in texts], "doc_id long, text string, score string, n_lines int")


@pytest.mark.parametrize("words, least", [(3, Fraction(9, 10)), (5, Fraction(8, 10))])
def test_similar_texts_are_those_of_all_pairs(docs, texts, words, least):
    sets, root = {}, {}
    for i, text in texts:
        found = re.findall(r"[^\x20\x09-\x0D]+", lower(text or ""))
        sets[i] = {tuple(found[k:k + words]) for k in range(max(1, len(found) - words + 1))} if found else set()
        root[i] = i
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and both >= least * len(sets[i] | sets[j]):
                a, b = root[i], root[j]
                root = {k: min(a, b) if r in (a, b) else r for k, r in root.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_texts(docs, words, least).collect()}
    assert got == {i: (len(sets[i]), root[i]) for i, _ in texts}


def test_lines_stay_in_the_last_document_only(docs, texts):
    got = {r.doc_id: r for r in drop_repeated_lines(docs).collect()}
    last = max(i for i, t in texts if LINE.lower() in (t or "").lower())
    for i, text in texts:
        lines = (text or "").split("\n")
        kept = [x for x in lines if i == last or x.strip().lower() != LINE.lower()]
        assert (got[i].n_lines, got[i].n_dropped, got[i].text) == (len(lines), len(lines) - len(kept), "\n".join(kept))
        assert got[i].score == "x"


def test_benchmark_passages(spark, docs, texts):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    long = word.findall(texts[5][1])
    items = [(1, " ".join(long[10:40])), (2, ", ".join(long[50:63]).upper()), (3, "ONE"), (4, None), (5, "kaba lodo"), (6, "!")]
    windows = {}
    for i, text in items:
        found = word.findall(lower(text or ""))
        for k in range(len(found) - min(13, len(found)) + 1 if found else 0):
            windows.setdefault(tuple(found[k:k + 13]), set()).add(str(i))
    got = {r.doc_id: r for r in benchmark_passages(docs, spark.createDataFrame(items, "item_id long, text string")).collect()}
    for i, text in texts:
        found, hit, of = word.findall(lower(text or "")), set(), set()
        for window, own in windows.items():
            for k in range(len(found) - len(window) + 1):
                if tuple(found[k:k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    of |= own
        assert (got[i].n_words, got[i].n_hit, got[i]["items"]) == (len(found), len(hit), sorted(of)), i


def test_ids_and_texts_of_long_texts_are_those_of_the_library(docs, texts):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=path)
    rows = encode_texts(docs.unionByName(docs.where("doc_id > 30")), path, chunk=700).collect()
    assert len(rows) == len(texts) + sum(i > 30 for i, _ in texts)
    got = {r.doc_id: (r["ids"], r.text) for r in rows}
    for i, text in texts:
        assert got[i] == (model.encode(text or ""), (text or "").replace("▁", " ")), i


def test_segments_give_the_ids_of_the_library():
    """Random texts made up for the test, mostly of blanks, line ends, digits and marks."""
    path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    rng, tokens = random.Random(2), ByteTokens(path)
    texts = ["a\n\nb", "a\n b", "\n\n\na"] + ["".join(rng.choice("  \n\n\tab1.'sé漢\u00a0\u3000-") for _ in range(rng.randrange(14))) for _ in range(20_000)]
    for text, ids in zip(texts, tokens(pa.array(texts))):
        assert ids.tolist() == tokens.tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_token_files_hold_the_ids_of_the_library(spark, docs, texts, scratch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_token_files(docs, f"{scratch}/ids", path)
    got = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in read_token_files(spark, f"{scratch}/ids").collect()}
    start = 0
    for i, text in texts:
        ids = Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids + [0]
        assert got[i] == (start, len(ids), zlib.crc32(np.array(ids, "<u4"))), i
        start += len(ids)


def test_blocks_round_trip():
    rng = np.random.default_rng(1)
    for ids in (rng.integers(0, 50000, 1000), np.array([7]), np.array([0, 2**32 - 1] * 70), np.full(300, 5)):
        ids = ids.astype(np.uint32)
        assert (unpack(pack(ids))[:len(ids)] == ids).all()


def test_personal_data(spark):
    """Addresses and numbers made up for the test."""
    rows = [(1, "mail a.b@c.de@f.gh or 1.2.3.4 and 1.2.3.999"), (2, "card 4111 1111 1111 1111, 4111 1111 1111 1112"),
            (3, "é +1 (389) 555-5010."), (4, "IBAN DE89 3704 0044 0532 0130 00"), (5, None), (6, "@" * 50 + "1" * 100_000)]
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans]
           for r in personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: [("email", 5, 13), ("ip", 22, 29)], 2: [("card", 5, 24)], 3: [("phone", 2, 19)],
                   4: [("iban", 5, 32)], 5: [], 6: []}


def test_urls(spark):
    urls = ["http://A.example.net/en/1", "https://x.net", "http://b.org/fr/2?q", "http://example.com/de/", "http://example.com/en/",
            "nothing", None, "http://notexample.com/de/"]
    got = [(r.host, r.path, r.rule, r.verdict) for r in judge_urls(
        spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).orderBy("page_id").collect()]
    assert got[:4] == [("a.example.net", "/en/1", "example.net/en/", "allow"), ("x.net", "", None, got[1][3]),
                       ("b.org", "/fr/2", "org/fr/", "allow"), ("example.com", "/de/", "example.com/de/", "block")]
    assert [g[2] for g in got[4:]] == [None] * 4 and {g[3] for g in got} <= {"allow", "block"}
    assert got[5][:2] == got[6][:2] == ("", "")


def test_mined_url_rules(spark):
    """Hosts made up for the test: most casino folders and one query lie on blocked hosts, and one host has a blocked folder."""
    urls = [f"http://h{i}.bad.test/a/b/c/d/casino/{i}" for i in range(45)] + [f"http://h{i}.bad.test/?id={i}&ad=x" for i in range(45)]
    urls += [f"http://mixed.test/de/{i}" for i in range(20)] + [f"http://mixed.test/en/{i}" for i in range(80)]
    open_urls = {"http://new.test/a/b/c/d/casino/1": "block", "http://other.test/?ad=x": "block", "http://other.test/?ad=y": "allow",
                 "http://mixed.test/fr/": "allow", "http://new.test/q/": "allow"}
    long = "http://long.test/" + "/".join(f"p{chr(97 + i % 26)}{'x' * i}" for i in range(60))
    rows = list(enumerate([*urls, *open_urls, *[long] * 8]))
    got = {r.page_id: r.verdict for r in judge_urls(spark.createDataFrame(rows, "page_id long, url string"),
                                                    (("block", "bad.test", "/"), ("block", "mixed.test", "/de/"))).collect()}
    assert [got[i] for i in range(190)] == ["block"] * 110 + ["allow"] * 80
    assert [got[190 + i] for i in range(len(open_urls))] == list(open_urls.values())
    assert [got[195 + i] for i in range(8)] == ["allow"] * 8


def test_vectors(spark):
    rng = np.random.default_rng(2)
    base = rng.standard_normal((30, 16))
    near = base[:10].repeat(12, axis=0) + rng.standard_normal((120, 16)) * 0.2
    rows = np.concatenate([base, near, base[:5]])
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.95) & ~np.eye(len(rows), dtype=bool)
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [1.0]]
    table = spark.createDataFrame([*enumerate(rows.tolist()), *enumerate(odd, 1000)], "vec_id long, embedding array<double>")
    got = {r.vec_id: r for r in similar_vectors(table).collect()}
    assert len(got) == len(rows) + len(odd)
    assert sum(got[i].n_links for i in range(len(rows))) >= 0.9 * linked.sum()
    assert all(got[i].n_links <= linked[i].sum() for i in range(len(rows)))
    assert all(got[1000 + i].n_links == 0 and got[1000 + i].kept for i in range(len(odd)))


def test_vectors_in_a_crowded_direction(spark):
    """A third of the vectors have a cosine of about 0.9 with each other, and some have a near copy."""
    rng = np.random.default_rng(3)
    rows = rng.standard_normal((6000, 64))
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    rows[:2000] = rows[-1] * 0.9 ** 0.5 + rows[:2000] * 0.1 ** 0.5
    rows[1000:1400] = rows[:400] + rng.standard_normal((400, 64)) * 0.035
    rows[4000:4400] = rows[3000:3400] + rng.standard_normal((400, 64)) * 0.035
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    least = np.arange(len(rows))
    while (after := np.array([least[near].min() for near in linked])).tolist() != least.tolist():
        least = after
    table = spark.createDataFrame(list(enumerate(rows.tolist())), "vec_id long, embedding array<double>")
    got = {r.vec_id: (r.n_links, r.component_id) for r in similar_vectors(table).collect()}
    wrong = [i for i in range(len(rows)) if got[i] != (linked[i].sum() - 1, least[i])]
    assert (least != np.arange(len(rows))).sum() > 600 and not wrong


def test_quality_and_language_on_held_out_texts(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet")
    model = train_quality(docs.where("doc_id % 3 > 0"), labels.where("doc_id % 3 > 0"))
    scored = score_quality(docs, model).where("doc_id % 3 = 0").join(labels, "doc_id").toPandas()
    assert ((scored["score"] >= 0.7) == (scored["quality"] == 1)).mean() > 0.93
    trigrams = train_trigrams(docs.where("doc_id % 3 > 0").selectExpr("doc_id AS id", "text", "lang"))
    rows = docs.where("doc_id % 3 = 0").selectExpr(
        "doc_id", "text", "lang", "CAST(NULL AS string) AS markup", "CAST(NULL AS string) AS suffix", "source AS host", "'d' AS domain")
    found = identify_languages(rows, trigrams).toPandas()
    assert (found["lang"] == found["language"]).mean() > 0.97


def test_rare_languages_are_known(spark):
    texts = spark.range(40_000).selectExpr("id", "'some words' AS text", "CASE id WHEN 7 THEN 'sv' ELSE 'en' END AS lang")
    assert train_trigrams(texts).languages == ["en", "sv"]


def test_empty_tables(spark, scratch):
    docs = spark.createDataFrame([], "doc_id long, text string")
    path = os.environ["TOKENIZER_DIR"]
    write_token_files(docs, f"{scratch}/none", f"{path}/byte_bpe_50k.json")
    for result in (similar_texts(docs), drop_repeated_lines(docs), personal_data(docs), read_token_files(spark, f"{scratch}/none"),
                   benchmark_passages(docs, docs.withColumnRenamed("doc_id", "item_id")),
                   encode_texts(docs, f"{path}/piece_bpe_32k.model"),
                   similar_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")),
                   judge_urls(spark.createDataFrame([], "page_id long, url string")),
                   score_quality(docs, train_quality(docs, spark.createDataFrame([], "doc_id long, quality int")))):
        assert result.count() == 0

