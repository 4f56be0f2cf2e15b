"""Personal data in texts: patterns, and words that give away whom a passage is about."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import chunks, saved, table

KINDS = ("email", "ip", "card", "phone", "term")
#: Characters and domain of an email address; the part before the @ reaches as far back as these characters do.
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

#: Words on either side by which a passage is told from its copies.
NEAR = 8
WORD = re.compile(r"[^\W\d_]+")
#: Different passages that must show a word and an entity in one document, and the share of the entity's information that makes it disclosing.
PASSAGES, DISCLOSED = 3, 0.8
#: Characters around an entity in which those words are looked for.
REACH = 160
#: Bits of the filter that tells which words are worth counting.
FILTER_BITS = 1 << 22

SPANS = "array<struct<start: long, stop: long, kind: string>>"


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(int(d) for d in digits[::-2]) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def patterns(text: str) -> list[tuple[int, int, str]]:
    """Spans (start, stop, kind) of emails, IP addresses, card and phone numbers, each kind leftmost and without overlaps."""
    found, done = [], 0
    at = text.find("@")
    while at >= 0:
        match = DOMAIN.match(text, at)
        if match:
            start = at
            while start > done and text[start - 1] in LOCAL:
                start -= 1
            if start < at:
                found.append((start, match.end(), "email"))
                done = match.end()
        at = text.find("@", max(at + 1, done))
    found += [(*m.span(), "ip") for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and luhn(digits):
            found.append((*m.span(), "card"))
    if "+" in text:
        found += [(*m.span(), "phone") for m in PHONE.finditer(text) if 10 <= sum(c.isdigit() for c in m[0]) <= 15]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def _hash(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode(), digest_size=8).digest(), "little", signed=True)


def surroundings(text: str, start: int, stop: int, others: list[tuple[int, int, str]]) -> list[tuple[str, int, int]]:
    """The NEAR words before and after a span, outside all spans: (lower-cased word, start, stop)."""
    free = lambda m: not any(m.start() < b and m.end() > a for a, b, _ in others)
    before = [m for m in WORD.finditer(text, max(0, start - REACH), start) if free(m)][-NEAR:]
    after = [m for m in WORD.finditer(text, stop, min(len(text), stop + REACH)) if free(m)][:NEAR]
    return [(m[0].lower(), *m.span()) for m in before + after]


def free_words(text: str, spans: list[tuple[int, int, str]]) -> list[tuple[str, int, int]]:
    """All words outside the spans, which are in order of start: (lower-cased word, start, stop)."""
    words, k, reach = [], 0, 0
    for m in WORD.finditer(text):
        while k < len(spans) and spans[k][0] < m.end():
            reach = max(reach, spans[k][1])
            k += 1
        if m.start() >= reach:
            words.append((m[0].lower(), *m.span()))
    return words


def _entities(text: str, found: list[tuple[int, int, str]]) -> set[tuple[int, int]]:
    """(entity, passage) as hashes for each span."""
    near = lambda a, b: surroundings(text, a, b, [s for s in found if s[1] > a - REACH and s[0] < b + REACH])
    return {(_hash(text[a:b].lower()), _hash(" ".join(w for w, *_ in near(a, b)))) for a, b, _ in found}


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64()), ("kind", pa.string())]))
    near = pa.list_(pa.struct([("entity", pa.int64()), ("passage", pa.int64())]))
    for part in chunks(batches):
        spans, held = [], []
        for text in part.column("text").to_pylist():
            found = patterns(text or "")
            spans.append([{"start": a, "stop": b, "kind": k} for a, b, k in found])
            held.append([{"entity": e, "passage": p} for e, p in _entities(text, found)] if found else [])
        yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("print"), pa.array(spans, span), pa.array(held, near)], names=["doc_id", "print", "spans", "near"])


def _together(entities: np.ndarray):
    """Every word of a document with each entity in it that the bitmap lets through, and a hash of the words around it."""

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches):
            for text in part.column("text").to_pylist():
                found = patterns(text or "")
                held = [(e, p) for e, p in _entities(text, found) if entities[e % FILTER_BITS]] if found else []
                if not held:
                    continue
                words = [w for w, *_ in free_words(text, found)]
                places = {w: i for i, w in reversed([*enumerate(words)])}
                around = [_hash(" ".join(words[max(0, i - NEAR) : i] + words[i + 1 : i + 1 + NEAR])) for i in places.values()]
                terms, around = pa.array(places, pa.string()), pa.array(around, pa.int64())
                for e, p in held:
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(terms), e)), pa.array(np.full(len(terms), p)), terms, around], names=["entity", "passage", "term", "around"])

    return pair


def _places(terms: np.ndarray):
    """Where the words that the bitmap lets through stand outside other spans."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches):
            known: dict[str, bool] = {}
            rows = []
            for doc_id, mark, text in zip(*(part.column(c).to_pylist() for c in ("doc_id", "print", "text")), strict=True):
                words = {w.lower() for w in set(WORD.findall(text or ""))}
                known |= {w: bool(terms[_hash(w) % FILTER_BITS]) for w in words if w not in known}
                if any(known[w] for w in words):
                    rows += [(doc_id, mark, *word) for word in free_words(text, patterns(text)) if known[word[0]]]
            kinds = {"doc_id": pa.int64(), "print": pa.int64(), "term": pa.string(), "start": pa.int64(), "stop": pa.int64()}
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds.values())], names=[*kinds])

    return find


def _documents_with(terms: np.ndarray):
    """Count the documents that hold each word the bitmap lets through."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches):
            counts: dict[str, int] = {}
            for text in part.column("text").to_pylist():
                for word in {w.lower() for w in set(WORD.findall(text or ""))}:
                    counts[word] = counts.get(word, 0) + 1
            kept = [(w, n) for w, n in counts.items() if terms[_hash(w) % FILTER_BITS]]
            yield pa.RecordBatch.from_arrays([pa.array([w for w, _ in kept], pa.string()), pa.array([n for _, n in kept], pa.int64())], names=["term", "n"])

    return count


def _bitmap(slots: DataFrame) -> np.ndarray:
    bits = np.zeros(FILTER_BITS, bool)
    bits[slots.toDF("slot").distinct().toPandas()["slot"].to_numpy(np.int64)] = True
    return bits


def _slots(terms: DataFrame) -> DataFrame:
    return terms.select("term").distinct().select(F.udf(lambda w: _hash(w) % FILTER_BITS, "long")("term"))


def disclosing_terms(scanned: DataFrame, docs: DataFrame) -> DataFrame | None:
    """(term): words that nearly give away an entity in the same document; None if no entity stands in enough passages.

    Seeing a word tells log(n(e,t) * N / (n(e) * n(t))) about an entity, out
    of log(N / n(e)) that there is to know. n(t) counts the documents of the
    whole corpus with the word; passages that are copies, around the entity
    or around the word, count once. With a frequent entity some rare words
    meet by chance, so the meeting must also be rarer than one in N.
    """
    near = scanned.select(F.explode("near").alias("x")).select("x.entity", "x.passage").distinct()
    entities = saved(near.groupBy("entity").agg(F.count("*").alias("passages")).where(F.col("passages") >= PASSAGES))
    if entities.isEmpty():
        return None
    pairs = docs.mapInArrow(_together(_bitmap(entities.select(F.pmod("entity", F.lit(FILTER_BITS))))), "entity long, passage long, term string, around long")
    both = F.least(F.count_distinct("passage"), F.count_distinct("around"))
    together = saved(pairs.groupBy("entity", "term").agg(both.alias("both")).where(F.col("both") >= PASSAGES))
    documents = docs.mapInArrow(_documents_with(_bitmap(_slots(together))), "term string, n long").groupBy("term").agg(F.sum("n").alias("documents"))
    total = F.lit(float(max(2, docs.count())))
    chance = F.col("passages") * F.col("documents") / total
    told = F.log(F.col("both") / chance)
    sure = F.col("both") * told - F.col("both") + chance >= F.log(total)
    return saved(together.join(documents, "term").join(entities, "entity").where((told >= DISCLOSED * F.log(total / F.col("passages"))) & sure).select("term").distinct())


def _scanned(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Spans by pattern for each row, and all places of disclosing terms: (term_doc, term_print, terms) for each different row that has any."""
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("print"))
    scanned = saved(docs.mapInArrow(_scan, f"doc_id long, print long, spans {SPANS}, near array<struct<entity: long, passage: long>>"))
    terms = disclosing_terms(scanned, docs)
    if terms is None:
        return scanned, docs.sparkSession.createDataFrame([], f"term_doc long, term_print long, terms {SPANS}")
    places = docs.mapInArrow(_places(_bitmap(_slots(terms))), "doc_id long, print long, term string, start long, stop long").join(terms, "term")
    span = F.struct("start", "stop", F.lit("term").alias("kind"))
    return scanned, places.groupBy(F.col("doc_id").alias("term_doc"), F.col("print").alias("term_print")).agg(F.collect_set(span).alias("terms"))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """All spans of personal data in docs (doc_id, text): (doc_id, spans), positions in code points, in order of start and kind.

    A disclosing term is a span wherever it stands, also in documents without
    the entity. A null text has none. Rows are kept apart even if they share a doc_id.
    """
    scanned, terms = _scanned(docs)
    ranked = lambda s: F.struct(s["start"], F.array_position(F.array(*map(F.lit, KINDS)), s["kind"]).alias("rank"), s["stop"], s["kind"])
    joined = F.concat("spans", F.coalesce("terms", F.array().cast(SPANS)))
    return scanned.join(terms, F.col("doc_id").eqNullSafe(F.col("term_doc")) & (F.col("print") == F.col("term_print")), "left").select(
        "doc_id", F.transform(F.array_sort(F.transform(joined, ranked)), lambda s: F.struct(s["start"].alias("start"), s["stop"].alias("stop"), s["kind"].alias("kind"))).alias("spans")
    )


def _redacted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The last column holds the places of disclosing terms."""
    for part in chunks(batches):
        texts = []
        for text, terms in zip(part.column("text").to_pylist(), part.column(part.num_columns - 1).to_pylist(), strict=True):
            if text is not None:
                pieces, done = [], 0
                for a, b, kind in sorted([*patterns(text), *((t["start"], t["stop"], "term") for t in terms or [])]):
                    if a >= done:
                        pieces += [text[done:a], f"[{kind.upper()}]"]
                    done = max(done, b)
                text = "".join([*pieces, text[done:]])
            texts.append(text)
        at = part.schema.get_field_index("text")
        yield part.set_column(at, part.schema.field(at), pa.array(texts, part.schema.field(at).type)).select(range(part.num_columns - 1))


def redact(docs: DataFrame) -> DataFrame:
    """docs with every span of personal data in text replaced by its kind in brackets; null texts stay null."""
    _, found = _scanned(docs)
    same = docs["doc_id"].eqNullSafe(found["term_doc"]) & (F.xxhash64(docs["text"]) == found["term_print"])
    free = "terms" + "_" * max(map(len, docs.columns))
    return docs.join(found, same, "left").select(*(docs[c] for c in docs.columns), found["terms"].alias(free)).mapInArrow(_redacted, docs.schema)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in all documents."""
    found = find_personal_data(table(spark, folder, "documents"))
    text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["stop"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS[:4]), F.sha2(text(F.filter("spans", lambda s: s["kind"] != "term")), 256).alias("base_sha256"), text(F.col("spans")).alias("spans"))
