"""The queries over stored tables against plain versions, digests and columns included."""

from __future__ import annotations

import hashlib
import html
import math
import os
import re
import zlib
from collections import Counter

import pytest
import sentencepiece
from test_decontaminate import scan
from test_near_duplicates import all_pairs, shingles
from test_vector_search import all_products

from loglens.llm import queries

SHA = lambda text: hashlib.sha256(text.encode()).hexdigest()
PART = lambda doc_id, parts: zlib.crc32(str(doc_id).encode()) % parts


@pytest.fixture(scope="module")
def texts(spark, small_tables):
    return {r.doc_id: r.text for r in spark.read.parquet(f"{small_tables}/documents.parquet").collect()}


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def rows(found, *columns):
    assert found.columns == list(columns)
    got = found.collect()
    assert len(got) == len(set(got))
    return {tuple(r) for r in got}


def test_document_quality(spark, small_tables, texts):
    found = rows(queries.document_quality(spark, small_tables), "doc_id", "held_out", "score", "predicted")
    assert {r[0] for r in found} == set(texts)
    assert all(held == (PART(i, 4) == 2) and 0 <= score <= 1 and predicted == (score >= 0.7) for i, held, score, predicted in found)


def test_contaminated_documents(spark, small_tables, texts):
    items = [tuple(r) for r in spark.read.parquet(f"{small_tables}/benchmark.parquet").collect()]
    want = set()
    for i, text in texts.items():
        n, hit, ids = scan(text, items, 10)
        want.add((i, n, hit, len(ids), SHA(",".join(ids)), hit > 0))
    assert rows(queries.contaminated_documents(spark, small_tables), "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated") == want


def test_page_texts(spark, small_tables):
    """The stored pages have their text in one article, with inline marks that don't separate words."""
    want = set()
    for r in spark.read.parquet(f"{small_tables}/pages.parquet").collect():
        article = "".join(re.findall(r"(?s)<article.*?</article>", r.html or ""))
        article = re.sub(r"(?s)<!--.*?-->|<(script|style|form|aside|nav)\b.*?</\1>", " ", article)
        plain = html.unescape(re.sub(r"<[^>]*>", " ", re.sub(r"</?(?:a|b|i|em|strong|span)\b[^>]*>", "", article)))
        text = " ".join(plain.split())
        want.add((r.page_id, r.url, text, len(text)))
    assert rows(queries.page_texts(spark, small_tables), "page_id", "url", "text", "n_chars") == want


def test_document_copies(spark, small_tables, texts):
    groups = all_pairs(texts.items(), 3, 85)
    want = {(i, len(shingles(text, 3)), groups[i], groups[i] == i) for i, text in texts.items()}
    assert rows(queries.document_copies(spark, small_tables), "doc_id", "n_shingles", "component_id", "kept") == want


def test_tokens_and_pieces(spark, small_tables, texts, library):
    ids = {i: library.encode(text or "") for i, text in texts.items()}
    counts = {(i, len((texts[i] or "").encode()), len(own), len(own) > 4096) for i, own in ids.items()}
    assert rows(queries.document_token_counts(spark, small_tables), "doc_id", "n_bytes", "n_tokens", "over_limit") == counts
    digests = {(i, len(own), SHA(",".join(map(str, own))), SHA(library.decode(own))) for i, own in ids.items()}
    assert rows(queries.document_pieces(spark, small_tables), "doc_id", "n_tokens", "ids_sha256", "decoded_sha256") == digests


def test_document_likelihoods(spark, small_tables, texts):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [""] for i, text in texts.items()}
    counts = Counter(w for i, own in words.items() if PART(i, 7) != 2 for w in own)
    total = sum(counts.values())
    found = queries.document_likelihoods(spark, small_tables)
    assert found.columns == ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    got = found.collect()
    assert {r.doc_id for r in got} == set(texts) and len(got) == len(texts)
    for r in got:
        own = words[r.doc_id]
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own)
        assert tuple(r)[1:5] == (PART(r.doc_id, 7) == 2, len(own), sum(w in counts for w in own), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and r.score < 0


def test_page_verdicts(spark, small_tables):
    got = queries.page_verdicts(spark, small_tables)
    assert got.columns == ["page_id", "host", "path", "rule", "verdict"]
    urls = {r.page_id: r.url for r in spark.read.parquet(f"{small_tables}/pages.parquet").collect()}
    found = got.collect()
    assert {r.page_id for r in found} == set(urls) and len(found) == len(urls)
    for r in found:
        place = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", urls[r.page_id] or "")
        host, path = (place[1].lower(), place[2]) if place else ("", "")
        fits = [(len(rule), rule, verdict) for verdict, rule in queries.URL_RULES
                if f".{host}".endswith("." + rule.split("/")[0]) and path.startswith("/" + rule.split("/", 1)[1])]
        assert (r.host, r.path, r.rule) == (host, path, max(fits)[1] if fits else None)
        assert r.verdict in ("allow", "block") and (not fits or r.verdict == max(fits)[2])


def test_similar_vectors(spark, small_tables):
    stored = [(r.vec_id, r.embedding, "") for r in spark.read.parquet(f"{small_tables}/embeddings.parquet").collect()]
    found = rows(queries.similar_vectors(spark, small_tables), "query_id", "rank", "vec_id", "score")
    assert found == all_products(stored, lambda i: i % 100 == 0, 10)
