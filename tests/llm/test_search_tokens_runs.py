"""Ranked search, token counts and periodic runs against plain versions on made-up texts."""

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from tidemark.llm import runs, search, token_counts

DOCS = "doc_id long, text string, score string, runs int"
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


@pytest.fixture(scope="module")
def texts():
    r = random.Random(2)
    words = ["the", "The", "naïve", "x1", "...", "don't", "Straße", "日本語", "a-b", *(f"w{i}" for i in range(60))]
    made = [" ".join(r.choice(words) for _ in range(r.randrange(1, 90))) for _ in range(150)]
    return [None, "", " \t\n", "...", made[0], made[0], "again " * 3000, " ".join(r.choice(words) for _ in range(20_000)), *made]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None, 1) for i, t in enumerate(texts)] + [(None, "the w1 w2", "odd", None)]
    return spark.createDataFrame(rows, DOCS).repartition(5)


def terms_of(text):
    return Counter(TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))


def test_search_equals_scoring_every_document(spark, docs, texts):
    items = [(1, "The w1, w2; straße STRASSE"), (2, "the"), (3, None), (4, "nowhere"), (5, "Again don't w3 w3"), (None, "日本語"), (6, "naïve"), (6, "x1")]
    counted = [(i, terms_of(t)) for i, t in enumerate(texts)] + [(None, terms_of("the w1 w2"))]
    documents = sum(1 for _, c in counted if c)
    length = sum(c.total() for _, c in counted)
    held = Counter(t for _, c in counted for t in c)
    wanted = {}
    for item, text in items:
        wanted.setdefault(item, set()).update(terms_of(text))
    want = set()
    for item, terms in wanted.items():
        scores = []
        for i, c in counted:
            m = 10 + 90 * c.total() * documents // length
            score = sum(math.floor(1000 * math.log((2 * documents + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms if c[t])
            if score and i is not None:
                scores.append((-score, i))
        want |= {(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:10], 1)}
    rows = search.ranked_search(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {tuple(r) for r in rows} == want and len(rows) == len(want)


def test_search_in_blocks_and_with_small_indexes(spark, docs, monkeypatch):
    items = spark.createDataFrame([(i, f"w{i} the w{i + 7}") for i in range(20)], "item_id long, text string")
    want = sorted(map(tuple, search.ranked_search(docs, items).collect()))
    monkeypatch.setattr(search, "QUERY_BYTES", 100)
    assert sorted(map(tuple, search.ranked_search(docs, items).collect())) == want


def test_search_of_empty_tables(spark, docs):
    items = spark.createDataFrame([(1, "the")], "item_id long, text string")
    assert search.ranked_search(docs.limit(0), items).count() == 0
    assert search.ranked_search(docs, items.limit(0)).count() == 0


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_counts_equal_the_tokenizer_on_random_text(tokenizer):
    r = random.Random(1)
    parts = [*"aab'''srvelltmd  \n\t12.,!-éß中文字日\u0085\x1c\x00ÀİşΩ٣½²😀́﻿　", "<|endoftext|>", " the", "ing", "aaaa", "----", "    ", "'re", "'ll", "'ve", "ÃÂ"]
    texts = ["".join(r.choice(parts) for _ in range(r.randrange(40))) for _ in range(8000)]
    texts += ["".join(map(chr, (r.randrange(0xD800) for _ in range(20)))) for _ in range(1000)] + ["ab" * 5000, "z" * 9000]
    want = [len(e.ids) for e in Tokenizer.from_file(tokenizer).encode_batch(texts, add_special_tokens=False)]
    assert token_counts.TokenCounter(tokenizer).count(list(texts)).tolist() == want


def test_token_counts_of_a_table(docs, texts, tokenizer):
    library = Tokenizer.from_file(tokenizer)
    rows = {r["doc_id"]: (r["n_bytes"], r["n_tokens"], r["over_limit"]) for r in token_counts.count_tokens(docs, tokenizer, 100).collect()}
    want = {i: (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in [*enumerate(texts), (None, "the w1 w2")]}
    assert rows == {i: (size, n, n > 100) for i, (size, n) in want.items()}
    assert token_counts.count_tokens(docs.limit(0), tokenizer).count() == 0


def test_a_bounded_transducer_counts_the_same(tokenizer, monkeypatch):
    counter = token_counts.token_counter(tokenizer)
    texts = [f"some words {i} andothers{i}" for i in range(200)]
    want = counter.count(list(texts)).tolist()
    monkeypatch.setattr(token_counts, "MOST_ARCS", 50)
    assert counter.count(list(texts)).tolist() == want


def plain_runs(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            stop = start
            while stop + period < len(words) and words[stop] == words[stop + period]:
                stop += 1
            length = stop + period - start
            if stop > start and length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            start = max(stop, start + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def periodic_texts(count, seed):
    r = random.Random(seed)
    for _ in range(count):
        words = [str(r.randrange(r.choice([1, 2, 3, 30]))) for _ in range(r.randrange(160))]
        if len(words) > 10 and r.random() < 0.6:
            start, period = r.randrange(len(words)), r.randrange(1, 12)
            for i in range(start + period, len(words)):
                words[i] = words[i - period]
        yield words


def test_extensions_equal_comparing_words():
    codes = np.random.default_rng(4).integers(0, 2, 700).astype(np.int32)
    codes[300:500] = codes[100:300]
    codes[-1] = 9
    extensions, r = runs.Extensions(codes), random.Random(1)
    pairs = [r.sample(range(699), 2) for _ in range(3000)] + [[100 + i, 300 + i] for i in range(190)]
    plain = lambda i, j: next(k for k in range(700) if codes[i + k] != codes[j + k])
    assert extensions.common(*np.array(pairs).T).tolist() == [plain(i, j) for i, j in pairs]


def test_runs_equal_comparing_all_periods(spark):
    texts = [" ".join(w) for w in periodic_texts(300, 3)] + [None, "", " \n", "a " * 2000]
    found = runs.collapse_runs(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)).collect()
    assert len(found) == len(texts)
    for row in found:
        words = (texts[row["doc_id"]] or "").split()
        want = plain_runs(words) if len(words) < 1000 else [(0, 2000, 1)]
        assert sorted(map(tuple, row["runs"])) == want
        dropped = {i for start, length, period in want for i in range(start + period, start + length)}
        assert row["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in dropped)
        best = min(want, key=lambda x: (-x[1] / x[2], x[0], x[2]), default=None)
        assert (tuple(row["strongest"]) if row["strongest"] else None) == best


def test_runs_of_odd_tables(docs):
    assert runs.run_report(docs).count() == docs.count()
    assert runs.run_report(docs.limit(0)).count() == 0
