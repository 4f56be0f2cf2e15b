"""Corpus operators on added tokens, very long texts and clashing column names."""

import os
import random
import time

import pyarrow as pa
from tokenizers import Tokenizer

import corpus_pipeline
from tidemark.llm import language, mixing, neardup, packing, pii, repeats, toxicity


def test_token_ids_equal_the_tokenizer_with_added_tokens():
    folder = os.environ["TOKENIZER_DIR"]
    library = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    texts = ["a <|endoftext|> b", "<|endoftext|>", "x<|endoftext|><|endoftext|>  y ", "<|endoftext| >", "no such token", "end  <|endoftext|>\n\n next's"]
    found = [ids.tolist() for ids in packing.token_ids(pa.array(texts), folder)]
    assert found == [library.encode(t, add_special_tokens=False).ids + [packing.END] for t in texts]


def plain_segments(scores, drift):
    """All maximal segments by their definition: the best stretch first, then the same to its left and right."""
    line = [-drift] * (scores[-1][0] + 1 if scores else 0)
    for place, score in scores:
        line[place] = score

    def search(a, b):
        best = max(((sum(line[i:j]), -(j - i), i, j) for i in range(a, b) for j in range(i + 1, b + 1)), default=(0,))
        if best[0] <= 0:
            return []
        _, _, i, j = best
        return [*search(a, i), (i, j - 1), *search(j, b)]

    return search(0, len(line))


def test_segments_are_all_maximal_ones():
    r = random.Random(4)
    for _ in range(200):
        scores = [(i, r.choice([-3, -2, -1, 1, 2, 3]) + r.random()) for i in range(25) if r.random() < 0.7]
        assert [(a, b) for a, b, _ in toxicity.segments(scores, 0.6)] == plain_segments(scores, 0.6)


def test_segments_of_a_very_long_text_take_linear_time():
    scores = [(3 * i, 1.0 - i * 1e-9) for i in range(200_000)]
    start = time.perf_counter()
    toxicity.segments(scores, 0.9)
    assert time.perf_counter() - start < 20


def test_large_languages_keep_a_share_of_the_sample():
    assert int(language.SHARES * language.DOCUMENTS / 10**12) > 0


def test_columns_named_like_working_columns_survive(spark):
    rows = [(i, f"write to a{i}@example.org about w{i}", "s", "kept", i) for i in range(20)] + [(None, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, terms string, _last_copy int")
    hidden = pii.redact(docs)
    assert hidden.columns == docs.columns
    assert {(r["terms"], r["_last_copy"]) for r in hidden.collect()} == {(x[3], x[4]) for x in rows}
    mixed = mixing.repeat_by_mixture(docs)
    assert mixed.columns == docs.columns and {r["_last_copy"] for r in mixed.collect()} == {x[4] for x in rows}


def changed_copies(count):
    """Made-up documents: one text with a word changed in each, and for every tenth a text of its own that shares its first half."""
    r = random.Random(6)
    first = [f"w{r.randrange(500)}" for _ in range(120)]
    rows = []
    for i in range(count):
        own = first[:60] + [f"v{r.randrange(500)}" for _ in range(60)] if i % 10 == 0 else list(first)
        own[r.randrange(120)] = f"x{i}"
        rows.append((i, " ".join(own)))
    return rows


def test_small_blocks_and_no_sampling_link_all_near_copies(spark, monkeypatch):
    rows = changed_copies(60)
    monkeypatch.setattr(neardup, "BLOCK", 7)
    monkeypatch.setattr(neardup, "SAMPLED", 0)
    sets = {i: {tuple(t.split()[k : k + 5]) for k in range(116)} for i, t in rows}
    reached = {i: i for i in sets}
    for _ in sets:
        reached = {i: min(reached[j] for j in sets if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])) for i in sets}
    found = neardup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == reached


def test_repeated_ids_are_cut_text_by_text(spark):
    shared, other = (" ".join(f"{c}{i}" for i in range(15)) for c in "ab")
    rows = [(1, shared), (1, shared), (2, f"x {shared} y"), (2, f"x {shared} y"), (2, f"{other} end"), (3, f"{other} {shared}"), (None, shared), (None, None)]
    found = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["n_words"], r["n_removed"]) for r in found) == [(0, 0, 0), (0, 15, 0), (1, 15, 0), (1, 15, 0), (2, 16, 0), (2, 17, 15), (2, 17, 15), (3, 30, 30)]


def test_one_row_stays_of_a_repeated_document(spark):
    text = " ".join(f"w{i}" for i in range(30))
    rows = [(1, text, "a"), (1, text, "a"), (2, text, "b"), (3, "something else", "b"), (None, text, "c")]
    kept = corpus_pipeline.keep_one_of_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string, source string"), "")
    assert sorted((r["doc_id"] or 0, r["source"]) for r in kept.collect()) == [(0, "c"), (1, "a"), (3, "b")]
