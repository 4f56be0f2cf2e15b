"""Corpus operators against plain versions on small made-up tables with odd rows."""

import hashlib
import itertools
import math
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from tidemark.llm import embedding_dups, language, mixing, neardup, packing, pii, quality, repeats, topk, toxicity
from tidemark.llm.components import components

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def made_up(count, seed=1, vocabulary=400, length=60):
    """Invented texts with copies, near copies, shared passages, and null, empty and very long rows."""
    r = random.Random(seed)
    text = lambda n: " ".join(f"w{r.randrange(vocabulary)}" for _ in range(n))
    shared = text(20)
    texts = [None, "", " \n ", "one two", "one two", text(30_000)]
    while len(texts) < count:
        kind = r.random()
        if kind < 0.2:
            texts.append(r.choice(texts))
        elif kind < 0.4 and len(texts[-1] or "") > 50:
            changed = texts[-1].split(" ")
            changed[r.randrange(len(changed))] = "changed"
            texts.append(" ".join(changed))
        elif kind < 0.6:
            texts.append(f"{text(r.randrange(40))}\t{shared} {text(10)}")
        else:
            texts.append(text(r.randrange(1, length * 2)))
    return texts


@pytest.fixture(scope="module")
def texts():
    return made_up(300)


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 7 == 0 else "en", None if i % 11 == 0 else f"s{min(i % 5, 2)}", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(4)


def groups_of(links, ids):
    lead = {i: i for i in ids}

    def find(x):
        while lead[x] != x:
            x = lead[x]
        return x

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        lead[b] = a
    return {i: find(i) for i in ids}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(20, 60)] + [(3, 3), (None, 4)]
    found = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(100, 141)} | {i: 7 for i in [7, *range(20, 60)]}


def test_near_duplicates_equal_all_pairs(docs, texts):
    sets = []
    for text in texts:
        w = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append(set(zip(*(w[k:] for k in range(5)), strict=False)) if len(w) >= 5 else {tuple(w)} if w else set())
    links = [(i, j) for i, j in itertools.combinations(range(len(sets)), 2) if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j])]
    want = groups_of(links, range(len(sets)))
    rows = neardup.near_duplicates(docs, 85).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in rows} == {i: (len(s), want[i], want[i] == i) for i, s in enumerate(sets)}


def test_signatures_estimate_similarity():
    one, two = np.arange(1000, dtype=np.uint64) * 7919, np.arange(200, 1200, dtype=np.uint64) * 7919
    agree = (neardup.signatures([one, two])[0] == neardup.signatures([two])[0]).mean()
    assert abs(agree - 800 / 1200) < 0.15


def test_shingle_counts_never_rule_out_similar_sets():
    rng = np.random.default_rng(3)
    pool = rng.integers(0, 1 << 63, 200_000, dtype=np.uint64)
    base = pool[:170]
    others = [base, pool[20:180], pool[100:400], pool[:0], pool]
    counts = np.stack([neardup.bin_counts(s) for s in others])
    shares = [100 * len(np.intersect1d(base, s)) >= 85 * len(np.union1d(base, s)) for s in others]
    passed = neardup.may_be_similar(counts[0], counts, 85)
    assert shares == [True, False, False, False, False] and passed[0]
    assert not passed[2] and not passed[3] and passed[4]  # the last one has full bins, which say nothing


def test_repeats_equal_every_window(docs, texts):
    first, want = {}, {}
    for i, text in enumerate(texts):
        w = words(text)
        for k in range(len(w) - 12):
            first.setdefault(tuple(w[k : k + 13]), i)
    for i, text in enumerate(texts):
        w = words(text)
        gone = {k + j for k in range(len(w) - 12) if first[tuple(w[k : k + 13])] < i for j in range(13)}
        kept = " ".join(x for k, x in enumerate(w) if k not in gone)
        want[i] = (len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_sha256"]) for r in repeats.remove_repeats(docs).collect()} == want


def test_crowded_anchors_change_nothing(docs, monkeypatch):
    usual = {tuple(r)[:4] for r in repeats.remove_repeats(docs).collect()}
    monkeypatch.setattr(repeats, "HOT", 1)
    monkeypatch.setattr(repeats, "SHARD_WORDS", 50)
    assert {tuple(r)[:4] for r in repeats.remove_repeats(docs).collect()} == usual


def test_windows_spread_by_their_own_hash_change_nothing(docs, monkeypatch):
    usual = {tuple(r)[:4] for r in repeats.remove_repeats(docs).collect()}
    monkeypatch.setattr(repeats, "HOT", -1)
    assert {tuple(r)[:4] for r in repeats.remove_repeats(docs).collect()} == usual


def test_copied_texts_are_compared_in_long_pieces(monkeypatch):
    """However many copies there are: cut at each anchor, they would be sent several times over."""
    monkeypatch.setattr(repeats, "HOT", 3)
    text, copies = " ".join(f"w{i}" for i in range(300)), 10
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(copies)), "text": [text] * copies})
    anchors = pa.Table.from_batches(repeats._anchors(iter([batch]))).sort_by("bucket")
    shared = pa.Table.from_batches(repeats._shared(iter(anchors.to_batches()))).to_pandas().groupby("doc_id")["anchor"].agg(list)
    marked = pa.RecordBatch.from_pydict({"doc_id": list(range(copies)), "text": [text] * copies, "anchors": [shared[i] for i in range(copies)]})
    pieces = pa.Table.from_batches(repeats._passages(iter([marked])))
    assert len(pieces) <= copies * (300 // repeats.STRETCH + 2)
    assert len(set(pieces["mark"].to_pylist())) == len(pieces) // copies


def test_automaton_tells_the_first_document():
    r, automaton = random.Random(5), repeats.SuffixAutomaton()
    passages = [[r.randrange(3) for _ in range(r.randrange(1, 25))] for _ in range(40)]
    for document, passage in enumerate(passages):
        automaton.add(passage, document)
    automaton.settle()
    holds = lambda run: next((d for d, p in enumerate(passages) if any(p[k : k + 4] == run for k in range(len(p) - 3))), -1)
    for text in passages + [[r.randrange(4) for _ in range(30)] for _ in range(20)]:
        assert automaton.match(text, 4) == [holds(text[k : k + 4]) for k in range(len(text) - 3)]


@pytest.fixture(scope="module")
def vectors():
    r = np.random.default_rng(2)
    rows = [r.standard_normal(8) for _ in range(150)]
    rows += [rows[i % 5] + r.normal(0, 0.15, 8) for i in range(80)] + [rows[3]] * 4 + [2 * rows[4]]
    return [(i, [float(x) for x in row]) for i, row in enumerate(rows)] + [(900, None), (901, [0.0] * 8), (902, [math.nan] * 8), (903, [None] * 8)]


def test_embedding_groups_equal_all_pairs(spark, vectors):
    sound = {i: np.array(v) for i, v in vectors[:-4]}
    cosine = lambda a, b: a @ b / np.linalg.norm(a) / np.linalg.norm(b)
    links = [(i, j) for i, j in itertools.combinations(sound, 2) if cosine(sound[i], sound[j]) >= 0.9]
    want, counts = groups_of(links, [i for i, _ in vectors]), np.bincount(np.array(links).reshape(-1), minlength=1000)
    found = embedding_dups.near_duplicate_vectors(spark.createDataFrame(vectors, "vec_id long, embedding array<double>"))
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in found.collect()} == {i: (counts[i], want[i]) for i, _ in vectors}


def test_vectors_in_a_cone_are_linked_whatever_the_window(spark, monkeypatch):
    monkeypatch.setattr(embedding_dups, "NEIGHBOURS", 2)
    r = np.random.default_rng(4)
    apart = r.standard_normal((800, 48))
    apart[1::2] = 0.7 * apart[::2] + 0.714 * apart[1::2]  # pairs at a cosine of about 0.94, all others at about 0.8
    rows = apart / np.linalg.norm(apart, axis=1, keepdims=True) * 0.447
    rows = np.column_stack([rows, np.full(len(rows), 0.894)])
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    near = rows @ rows.T >= 0.9
    want = groups_of(np.argwhere(np.triu(near, 1)).tolist(), range(len(rows)))
    found = embedding_dups.near_duplicate_vectors(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)], "vec_id long, embedding array<double>")).collect()
    right = sum((x["n_links"], x["component_id"]) == (near[x["vec_id"]].sum() - 1, want[x["vec_id"]]) for x in found)
    assert right >= 0.99 * len(rows)


def test_top_products_equal_a_full_sort(spark, vectors, monkeypatch):
    monkeypatch.setattr(topk, "CANDIDATE_BLOCK", 60)
    whole = topk.whole_vectors(spark.createDataFrame(vectors, "vec_id long, embedding array<double>"), "vec_id", "embedding")
    parts = {i: np.floor(np.array(v, float) * 1024).astype(int) for i, v in vectors[:-3] if v is not None} | {901: np.zeros(8, int)}
    want = set()
    for q in (i for i in parts if i % 50 == 0):
        best = sorted((-int(parts[q] @ parts[c]), c) for c in parts if c != q)[:10]
        want |= {(q, rank, c, -s) for rank, (s, c) in enumerate(best, 1)}
    assert {tuple(r) for r in topk.top_inner_products(whole.where("id % 50 = 0"), whole).collect()} == want


def test_token_ids_equal_whole_encoding():
    folder = os.environ["TOKENIZER_DIR"]
    odd = ["a  b", "a   b", "a\n  b", " a", "a  ", "", None, "\n\n a", "it's  \n x", "a  　b", "naïve café\r\n x" * 50]
    encoder, _ = packing.vocabulary(folder)
    found = packing.token_ids(pa.array(odd, pa.string()), folder)
    assert [list(x) for x in found] == [[*encoder.encode_ordinary(t or ""), 0] for t in odd]


def test_packing_is_gapless_and_complete(docs, texts):
    encoder, _ = packing.vocabulary(os.environ["TOKENIZER_DIR"])
    rows = packing.pack(docs, os.environ["TOKENIZER_DIR"]).toPandas()
    total = 0
    for i, own in rows.sort_values("piece").groupby("doc_id"):
        ids = np.array([*encoder.encode_ordinary(texts[i] or ""), 0], "<u4")
        total += len(ids)
        assert list(own["start"]) == list(np.cumsum(own["length"]) - own["length"]) and own["length"].sum() == len(ids)
        assert (own["length"].iloc[1:] == 2048).all()
        assert [zlib.crc32(ids[s : s + n].tobytes()) for s, n in zip(own["start"], own["length"], strict=True)] == list(own["ids_crc32"])
    rows = rows.sort_values(["sequence_id", "offset"])
    assert (rows.groupby("sequence_id")["length"].cumsum() - rows["length"] == rows["offset"]).all()
    assert rows.groupby("sequence_id")["length"].sum().max() <= 2048
    assert rows["sequence_id"].nunique() <= math.ceil(total / 2048) + 2


def test_personal_data_patterns():
    # Invented addresses and numbers; the card number only has a right check digit.
    text = "x a.b@c-d.example.org, 10.0.0.300 10.0.0.25 1.2.3.4.5.6.7.8, 4111 1111 1111 1111, 4111111111111112, +1 (555) 010-0199 a@b.c_d@e.f @x.y"
    spans = [(kind, text[a:b]) for a, b, kind in pii.patterns(text)]
    assert spans == [
        ("email", "a.b@c-d.example.org"), ("ip", "10.0.0.25"), ("ip", "1.2.3.4"), ("ip", "5.6.7.8"), ("card", "4111 1111 1111 1111"),
        ("phone", "+1 (555) 010-0199"), ("email", "a@b.c"), ("email", "_d@e.f"),
    ]


def test_disclosing_words_are_found_and_hidden(spark):
    # Invented: "zanzibarian" stands only near one made-up address, in three different passages.
    rows = [(i, f"common words {town} the zanzibarian wrote at kim@x.example today") for i, town in enumerate(("northtown", "southtown", "easttown"))]
    rows += [(i, f"common words wrote today from the nobody{i} at home") for i in range(3, 60)] + [(60, None), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: [s["kind"] for s in r["spans"]] for r in pii.find_personal_data(docs).collect()}
    assert found[0] == ["term", "email"] and found[9] == [] and found[60] == []
    hidden = {r["doc_id"]: r["text"] for r in pii.redact(docs).collect()}
    assert hidden[1] == "common words southtown the [TERM] wrote at [EMAIL] today" and hidden[60] is None


def test_disclosing_words_are_hidden_wherever_they_stand(spark):
    # Invented names and address: "Li" stands far from the address, and once without it.
    r = random.Random(6)
    plain = lambda n: " ".join(r.choice(["one", "two", "red", "blue", "old", "new"]) for _ in range(n))
    rows = [(i, f"{plain(20)} Li {plain(60)} write to someone@x.example {plain(20)}") for i in range(4)]
    rows += [(4, "one Li two, li")] + [(i, f"{plain(40)} write to {plain(9)}") for i in range(5, 80)]
    hidden = {x["doc_id"]: x["text"] for x in pii.redact(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert hidden == {i: t.replace("Li", "[TERM]").replace("li", "[TERM]").replace("someone@x.example", "[EMAIL]") for i, t in rows}


def test_every_toxic_passage_is_found():
    # Invented words stand for toxic ones.
    weights = {f"bad{c}": 2.0 for c in "abcdefgh"} | {"odd": 1.5}
    bad, plain = list(weights)[:8], ["plain"]
    passages = lambda words: [(a, b) for a, b, _ in toxicity.toxic_passages(words, weights)[1]]
    assert passages(bad + plain * 900 + bad) == [(0, 7), (908, 915)]
    assert passages(bad + plain * 90 + bad) == [(0, 7), (98, 105)]
    scattered = [w for b in bad for w in [b, *plain * 400]]
    assert (len(scattered), len(scattered) + 7) in passages(scattered + bad)
    assert passages((["odd"] + plain * 9) * 300) == []


def test_training_drops_only_copies(spark):
    # Invented texts that all share one long word; the last two are near copies of the first.
    r = random.Random(8)
    rows = [(i, "extraordinarily " + " ".join(f"w{r.randrange(500)}" for _ in range(80)), i % 2) for i in range(40)]
    rows += [(40, rows[0][1] + " more", 0), (41, rows[0][1] + " again", 1)]
    kept = toxicity.without_copies(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    assert sorted(x["doc_id"] for x in kept.collect()) == [*range(40), 41]


def test_mixture_keeps_all_and_holds_the_limit(spark):
    docs = spark.createDataFrame([(i, "a b c", None if i % 10 == 1 else "big" if i % 10 else "small") for i in range(2000)], "doc_id long, text string, source string")
    rows = mixing.mix_sources(docs).toPandas()
    uses = rows.fillna({"source": "?"}).groupby("source")["doc_id"].agg(["count", "nunique"])
    assert uses["nunique"].sum() == 2000 and (uses["count"] <= 2.02 * uses["nunique"]).all()
    assert uses.loc["small", "count"] > 1.9 * uses.loc["small", "nunique"] and uses.loc["big", "count"] == 1600


def test_models_on_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").toPandas()
    for scored, label, least in ((quality.document_quality(spark, folder), "quality", 0.98), (toxicity.document_toxicity(spark, folder), "toxic", 0.96)):
        both = scored.where("held_out").toPandas().merge(labels, on="doc_id")
        assert (both["predicted"] == both[label]).mean() >= least
        assert scored.where("score is null or score < 0 or score > 1").isEmpty()
    known = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    both = language.document_language(spark, folder).where("held_out").join(known, "doc_id").toPandas()
    assert (both["lang"] == both["lang_pred"]).mean() >= 0.98


def test_empty_tables_and_clashing_columns(spark, docs):
    none, labels = spark.createDataFrame([], DOCS), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    folder = os.environ["TOKENIZER_DIR"]
    jobs = [
        neardup.near_duplicates, repeats.remove_repeats, lambda d: quality.score_quality(d, labels), language.identify_language,
        lambda d: toxicity.score_toxicity(d, labels), pii.find_personal_data, mixing.mix_sources, lambda d: packing.pack(d, folder),
    ]
    clashing = docs.limit(20).selectExpr("*", "1 as score", "2 as component", "3 as row", "4 as terms_", "5 as part", "6 as label")
    for job in jobs:
        assert job(none).count() == 0
        assert job(clashing).count() >= 20


def test_pipeline_stages_keep_the_columns(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns and docs.count() > 0
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
