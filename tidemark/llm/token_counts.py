"""Token counts of whole texts by two finite-state transducers compiled from a byte-level BPE tokenizer.

The first transducer cuts text into pieces: runs of letters, numbers, other
symbols and white space, as the tokenizer's pattern has them. It has a dozen
states, so a stretch of text is a small map from the state before it to the
state after it. All stretches are mapped at once, a prefix scan composes the
maps, and then every stretch knows its true state and marks its cuts.

The second transducer reads the bytes of a piece. Each of its transitions
carries the change in the number of tokens. A state is the end of a piece that
a longer token may still take up, with the last token at each place in it.
States are compiled when a text first needs them.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemark.llm.common import chunks, table

TOKENIZER = "byte_bpe_50k.json"
LIMIT = 512
#: Characters that one lane of the piece transducer reads.
LANE = 128
#: Transitions compiled before the merge transducer starts anew, so that its memory is bounded.
MOST_ARCS = 1_500_000
#: Stands for the end of a text and for added tokens between texts; no text can hold this code.
END = 0xD800

# Character classes: letters with a role in contractions, other letters, numbers, the apostrophe, symbols, space, other white space, end.
_S, _R, _V, _L, _E, LETTER, NUMBER, APOSTROPHE, SYMBOL, SPACE, BLANK, STOP = range(12)
# States: a piece must begin; inside letters, numbers, symbols; a lone apostrophe, also with r, v or l behind it; one blank or more, the last a space or not.
FRESH, LETTERS, NUMBERS, SYMBOLS, QUOTE, QUOTE_R, QUOTE_V, QUOTE_L, SPACE_1, SPACES, BLANK_1, BLANKS = range(12)
#: What a transition cuts: before its own character, and before the previous one.
HERE, BEFORE = 1, 2


def _piece_transitions() -> tuple[np.ndarray, np.ndarray]:
    """(next state, cuts) for each state and character class."""
    run = {LETTER: LETTERS, NUMBER: NUMBERS, SYMBOL: SYMBOLS} | dict.fromkeys((_S, _R, _V, _L, _E), LETTERS)
    begin = run | {APOSTROPHE: QUOTE, SPACE: SPACE_1, BLANK: BLANK_1, STOP: FRESH}
    to, cuts = np.zeros((12, 12), np.uint8), np.zeros((12, 12), np.uint8)
    for state in range(12):
        for kind in range(12):
            to[state, kind], cuts[state, kind] = begin[kind], HERE
    for state, kinds in ((LETTERS, (_S, _R, _V, _L, _E, LETTER)), (NUMBERS, (NUMBER,)), (SYMBOLS, (SYMBOL, APOSTROPHE)), (QUOTE, (SYMBOL, APOSTROPHE))):
        for kind in kinds:
            to[state, kind], cuts[state, kind] = SYMBOLS if state == QUOTE else state, 0
    for kind, state in ((_S, FRESH), (_R, QUOTE_R), (_V, QUOTE_V), (_L, QUOTE_L)):
        to[QUOTE, kind], cuts[QUOTE, kind] = state, 0
    for state, last in ((QUOTE_R, _E), (QUOTE_V, _E), (QUOTE_L, _L)):
        to[state], cuts[state] = to[LETTERS], cuts[LETTERS] | BEFORE
        to[state, last], cuts[state, last] = FRESH, 0
    for state in (SPACE_1, SPACES, BLANK_1, BLANKS):
        for kind in range(12):
            if kind in (SPACE, BLANK):
                to[state, kind], cuts[state, kind] = SPACES if kind == SPACE else BLANKS, 0
            elif kind != STOP:
                cuts[state, kind] = (0 if state in (SPACE_1, SPACES) else HERE) | (BEFORE if state in (SPACES, BLANKS) else 0)
                if kind == APOSTROPHE and state in (SPACE_1, SPACES):
                    to[state, kind] = SYMBOLS
    return to, cuts


def _tables() -> tuple[bytes, bytes]:
    """The transitions as tables for bytes.translate, at the place 12 * class + state."""
    return tuple(t.T.tobytes().ljust(256, b"\0") for t in _piece_transitions())


NEXT, CUTS = _tables()


def piece_starts(kinds: np.ndarray) -> np.ndarray:
    """Whether a piece begins at each character, given the characters' classes.

    The text starts in state FRESH, and so does whatever follows a STOP.
    """
    size = len(kinds)
    if not size:
        return np.zeros(0, bool)
    lanes = -(-size // LANE)
    padded = np.full(lanes * LANE, STOP, np.uint8)
    padded[:size] = kinds
    columns = np.ascontiguousarray(padded.reshape(lanes, LANE).T) * np.uint8(12)

    def looked_up(at: np.ndarray, transitions: bytes) -> np.ndarray:
        return np.frombuffer(at.tobytes().translate(transitions), np.uint8).reshape(at.shape)

    maps = np.repeat(np.arange(12, dtype=np.uint8)[:, None], lanes, axis=1)
    for column in columns:
        maps = looked_up(column + maps, NEXT)
    step = 1
    while step < lanes:
        later = np.take_along_axis(maps[:, step:], maps[:, :-step].astype(np.intp), axis=0)
        maps = np.concatenate([maps[:, :step], later], axis=1)
        step *= 2

    state, cuts = np.concatenate([[FRESH], maps[FRESH, :-1]]).astype(np.uint8), np.empty_like(columns)
    for i, column in enumerate(columns):
        cuts[i], state = looked_up(column + state, CUTS), looked_up(column + state, NEXT)
    cuts = cuts.T.ravel()[:size]
    starts = (cuts & HERE) > 0
    starts[:-1] |= (cuts[1:] & BEFORE) > 0
    return starts


class MergeTransducer:
    """Counts the tokens of a piece byte by byte.

    `ranks` gives each token's bytes its place in the order of merges, single
    bytes first with -1; `halves` the two tokens that a token is merged from.

    Two tokens stand side by side in a result unless a merge would join them
    across their border while they are merged themselves. A state therefore
    knows, for each place where the next token may begin, the number of tokens
    up to there and the right edges that the text behind it could still join.
    """

    def __init__(self, ranks: dict[bytes, int], halves: dict[bytes, tuple[bytes, bytes]]) -> None:
        self.ranks, self.halves = ranks, halves
        self.pairs = {pair: ranks[token] for token, pair in halves.items()}
        self.beginnings = {token[:i] for token in ranks for i in range(1, len(token))}
        self.joins = {(a, b[:i]) for a, b in self.pairs for i in range(len(b) + 1)}
        self.edges = lru_cache(1 << 16)(self._edges)
        self.open_edges = lru_cache(1 << 18)(self._open_edges)
        self.apart = lru_cache(1 << 18)(self._apart)
        self.clear()

    def clear(self) -> None:
        """Forget all compiled states but the first."""
        self.size, self.first = 0, {}
        self.states: dict[tuple, dict] = {}
        self.keys: dict[int, tuple] = {id(self.first): (b"", (((), 0),))}

    def _edges(self, token: bytes, side: int) -> tuple[tuple[bytes, float], ...]:
        """The tokens that stand at one edge of a token while it is merged, each with the rank of the merge that ends it."""
        out = [(token, float("inf"))]
        while token in self.halves:
            out.append((self.halves[token][side], self.ranks[token]))
            token = out[-1][0]
        return tuple(out)

    def _open_edges(self, edges: tuple, text: bytes) -> tuple[tuple[bytes, float], ...]:
        """Those right edges that a merge could join to a token at the beginning of a text of which this much is known."""
        return tuple((a, ends) for a, ends in edges if (a, text) in self.joins or any((a, text[:i]) in self.pairs for i in range(1, len(text))))

    def _apart(self, edges: tuple, token: bytes) -> bool:
        """Whether no merge joins these right edges to the token behind them. On equal ranks the merge further left comes first."""
        for a, a_ends in edges:
            for b, b_ends in self.edges(token, 0):
                rank = self.pairs.get((a, b))
                if rank is not None and rank < a_ends and rank <= b_ends:
                    return False
        return True

    def _compile(self, state: dict, byte: int) -> tuple[dict, int]:
        """Add the transition from a state on a byte: next state, and the change in the number of tokens."""
        open_end, places = self.keys[id(state)]
        text = open_end + bytes((byte,))
        for start, place in enumerate(places):
            token = text[start:]
            if place and token in self.ranks and self.apart(place[0], token):
                break
        change = place[1] + 1
        # Only places from which a longer token may begin matter, and the end.
        kept = [(self.open_edges(p[0], text[i:]), p[1] - change) if p and text[i:] in self.beginnings else None for i, p in enumerate(places)]
        low = next((i for i, p in enumerate(kept) if p), len(text))
        key = text[low:], (*kept[low:], (self.open_edges(self.edges(token, 1), b""), 0))
        target = self.states.get(key)
        if target is None:
            target = self.states[key] = {}
            self.keys[id(target)] = key
        state[byte] = target, change
        self.size += 1
        return target, change

    def count(self, piece: bytes) -> int:
        if self.size > MOST_ARCS:
            self.clear()
        state, total = self.first, 0
        for byte in piece:
            state, change = state.get(byte) or self._compile(state, byte)
            total += change
        return total


class TokenCounter:
    """Both transducers of a tokenizer file with a byte-level BPE model."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, splitter = spec["model"], spec["pre_tokenizer"] or {}
        if model["type"] != "BPE" or splitter.get("type") != "ByteLevel" or spec["normalizer"] or splitter.get("add_prefix_space") or not splitter.get("use_regex", True):
            raise ValueError("only tokenizers with a plain byte-level BPE model can be compiled")
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]):
            raise ValueError("added tokens must stand for themselves alone")
        self.added = [t["content"] for t in spec["added_tokens"]]
        byte_of = self._letters()
        decoded = lambda token: bytes(byte_of[c] for c in token)
        merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        halves = {decoded(a + b): (decoded(a), decoded(b)) for a, b in merges}
        ranks = {bytes((b,)): -1 for b in range(256)} | {token: rank for rank, token in enumerate(halves)}
        self.merges = MergeTransducer(ranks, halves)
        self.kinds = self._kinds(Tokenizer.from_file(path))

    @staticmethod
    def _letters() -> dict[str, int]:
        """The byte that each character of a byte-level vocabulary stands for: printable ones for themselves, the rest numbered from 256."""
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in plain]
        return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}

    @staticmethod
    def _kinds(tokenizer: Tokenizer) -> np.ndarray:
        """The class of every character, as the tokenizer's own splitter treats it.

        A character joins the letter, number, symbol or blank before it if it
        is of the same class.
        """
        kinds = np.full(0x110000, SYMBOL, np.uint8)
        pieces = tokenizer.pre_tokenizer.pre_tokenize_str
        for block in np.array_split(np.delete(np.arange(0x110000), np.s_[0xD800:0xE000]), 4344):
            text = "".join(map(chr, block))
            if len(pieces(f"!{text}!")) == 1:
                continue
            if len(pieces(f"a{text}a")) == 1:
                kinds[block] = LETTER
                continue
            for probe, kind in (("a", LETTER), ("1", NUMBER), ("\n", BLANK)):
                joined = [len(pieces(f"{probe}{c}{probe}")) == 1 for c in text]
                kinds[block[joined]] = kind
        kinds[[ord(c) for c in "stmd"]] = _S
        kinds[[ord(c) for c in "rvle"]] = _R, _V, _L, _E
        kinds[ord("'")], kinds[ord(" ")], kinds[END] = APOSTROPHE, SPACE, STOP
        return kinds

    def count(self, texts: list[str]) -> np.ndarray:
        """The number of tokens of each text."""
        extra = np.zeros(len(texts), np.int64)
        end = chr(END)
        for token in self.added:
            for i, text in enumerate(texts):
                if token in text:
                    extra[i] += text.count(token)
                    texts[i] = text.replace(token, end)
        codes = np.frombuffer((end.join(texts) + end).encode("utf-32-le", "surrogatepass"), np.uint32)
        sizes = np.array([len(t) for t in texts], np.int64) + 1
        starts = piece_starts(self.kinds[codes]) & (codes != END)
        widths = (codes != END).astype(np.uint8) + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF)
        widths[codes == END] = 0
        at = np.flatnonzero(starts)
        edges = np.concatenate([[0], np.cumsum(widths, dtype=np.int64)])
        edges = np.concatenate([edges[at], edges[-1:]])
        data = "".join(texts).replace(end, "").encode()
        pieces = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(at), [None, pa.py_buffer(edges), pa.py_buffer(data)]).dictionary_encode()
        each = np.fromiter(map(self.merges.count, pieces.dictionary.to_pylist()), np.int64, len(pieces.dictionary))
        totals = np.concatenate([[0], np.cumsum(each[pieces.indices.to_numpy()] if len(at) else np.zeros(0, np.int64))])
        bounds = np.searchsorted(at, np.concatenate([[0], np.cumsum(sizes)]))
        return totals[bounds[1:]] - totals[bounds[:-1]] + extra


@lru_cache(maxsize=2)
def token_counter(path: str) -> TokenCounter:
    """The compiled tokenizer, once per Python process."""
    return TokenCounter(path)


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = LIMIT) -> DataFrame:
    """Count the tokens of docs (doc_id, text) without begin, end or padding tokens.

    `tokenizer` is the path of a byte-level BPE file that every machine holds.
    Returns doc_id, n_bytes (UTF-8), n_tokens and over_limit (more than `limit`
    tokens), one row for each input row, repeated ones and those without a
    doc_id included. A null text counts as empty, with no tokens. Strings of
    added tokens inside a text count as that one token.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = token_counter(tokenizer)
        for part in chunks(batches):
            texts = pc.fill_null(part.column("text"), "")
            arrays = [part.column("doc_id"), pc.binary_length(texts).cast(pa.int64()), pa.array(counter.count(texts.to_pylist()))]
            yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", "n_bytes", "n_tokens"])

    counts = docs.select("doc_id", "text").mapInArrow(counted, "doc_id long, n_bytes long, n_tokens long")
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document by the vocabulary file in the folder that TOKENIZER_DIR names."""
    return count_tokens(table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
