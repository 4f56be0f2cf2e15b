"""Periodic runs: passages in which a stretch of words follows on itself at least four times.

A run with period q and at least 4q words covers a point of the grid 0, q, 2q,
... with three more periods behind it. So all grids together, about n log n
points of a text of n words, meet every run. A few equal words rule out nearly
all points; for the others, the longest common extension (LCE) of the text at
the point and one period later tells how far the run goes.

LCE queries take constant time. A difference cover holds six of every 31
places, chosen so that any two places reach covered ones within 30 equal steps.
Only suffixes that begin at covered places are sorted. A query compares the few
words up to them and reads the rest as a range minimum of the common prefixes
of sorted neighbours, from a sparse table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import chunks, split_words

#: Repetitions and words that a run has at least.
REPEATS, SHORTEST = 4, 6
#: Every difference modulo MODULUS is one between two members of COVER.
MODULUS, COVER = 31, np.array([0, 1, 3, 8, 12, 18])
#: Grid points looked at together.
POINTS = 1 << 21


def _steps_to_cover() -> np.ndarray:
    """For a place and the distance to another, both modulo MODULUS: steps until both are covered."""
    steps = np.full((MODULUS, MODULUS), MODULUS)
    for a in COVER:
        for b in COVER:
            place = np.arange(MODULUS)
            steps[place, (b - a) % MODULUS] = np.minimum(steps[place, (b - a) % MODULUS], (a - place) % MODULUS)
    return steps


STEPS = _steps_to_cover()


class Extensions:
    """Longest common extensions between places of a sequence of codes that ends in one found nowhere else."""

    def __init__(self, codes: np.ndarray) -> None:
        blocks = -(-len(codes) // MODULUS)
        self.codes = np.full((blocks + 1) * MODULUS, -1, np.int32)
        self.codes[: len(codes)] = codes
        self.slot = np.zeros(MODULUS, np.int64)
        self.slot[COVER] = np.arange(len(COVER))
        covered = (np.arange(blocks)[:, None] * MODULUS + COVER).ravel()
        windows = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(self.codes, MODULUS)[covered])
        names = [np.unique(windows.view(f"V{4 * MODULUS}").ravel(), return_inverse=True)[1].astype(np.int64)]
        while names[-1].max(initial=-1) + 1 < len(covered) and len(COVER) << (len(names) - 1) < len(covered):
            name, ahead = names[-1], len(COVER) << (len(names) - 1)
            behind = np.concatenate([name[ahead:] + 1, np.zeros(ahead, np.int64)])
            names.append(np.unique(name * (len(covered) + 1) + behind, return_inverse=True)[1])

        order = np.argsort(names[-1], kind="stable")
        self.rank = np.empty(len(order), np.int64)
        self.rank[order] = np.arange(len(order))
        a, b = order[:-1].copy(), order[1:].copy()
        common = np.zeros(len(a), np.int32)
        for level in range(len(names) - 1, -1, -1):
            inside = np.flatnonzero(np.maximum(a, b) < len(covered))
            same = inside[names[level][a[inside]] == names[level][b[inside]]]
            common[same] += MODULUS << level
            a[same] += len(COVER) << level
            b[same] += len(COVER) << level
        inside = np.flatnonzero(np.maximum(a, b) < len(covered))
        common[inside] += np.argmin(windows[a[inside]] == windows[b[inside]], axis=1).astype(np.int32)
        self.least = [common]
        while len(self.least[-1]) > 1 << (len(self.least) - 1):
            half = 1 << (len(self.least) - 1)
            self.least.append(np.minimum(self.least[-1][:-half], self.least[-1][half:]))

    def _covered(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """The common extension of covered places."""
        size = len(COVER)
        x, y = (self.rank[p // MODULUS * size + self.slot[p % MODULUS]] for p in (i, j))
        low, width = np.minimum(x, y), np.abs(x - y)
        level = np.frexp(width.astype(np.float64))[1] - 1
        out = np.empty(len(i), np.int64)
        for k in np.unique(level):
            at = np.flatnonzero(level == k)
            out[at] = np.minimum(self.least[k][low[at]], self.least[k][low[at] + width[at] - (1 << int(k))])
        return out

    def common(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """How many words from i and from j on are the same, for places i != j."""
        steps = STEPS[i % MODULUS, (j - i) % MODULUS]
        out, active = np.zeros(len(i), np.int64), np.arange(len(i))
        for step in range(MODULUS):
            reached = steps[active] == step
            done = active[reached]
            if len(done):
                out[done] = step + self._covered(i[done] + step, j[done] + step)
            active = active[~reached]
            active = active[self.codes[i[active] + step] == self.codes[j[active] + step]]
            if not len(active):
                break
            out[active] = step + 1
        return out


def _spread(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For counts (2, 3): which one an item belongs to, and its place there: (0, 0, 1, 1, 1), (0, 1, 0, 1, 2)."""
    owner = np.repeat(np.arange(len(counts)), counts)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)


def _likely_points(codes: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Grid points (text, place, period) that have equal words where a run would have them."""
    text, period = _spread(sizes // REPEATS)
    period += 1
    points = (sizes[text] - 1) // period - (REPEATS - 2)
    totals = np.cumsum(points)
    first = 0
    while first < len(points):
        stop = max(first + 1, int(np.searchsorted(totals, (totals[first - 1] if first else 0) + POINTS, side="right")))
        which, k = _spread(points[first:stop])
        which += first
        place = starts[text[which]] + k * period[which]
        for share, ahead in ((0, 0), (0, 1), (2, 0), (2, 1), (0, 2), (4, 0), (4, 1)):
            q = period[which]
            at = place + ahead * q + (q // share if share else 0)
            same = codes[at] == codes[at + q]
            which, place = which[same], place[same]
        if len(which):
            yield text[which], place, period[which]
        first = stop


def _runs_at(extensions: Extensions, begin: np.ndarray, text: np.ndarray, place: np.ndarray, period: np.ndarray) -> np.ndarray:
    """Runs (text, start, length, period) whose first grid point is among those given; multiples of a period included."""
    ahead = extensions.common(place, place + period)
    long = ahead > (REPEATS - 2) * period
    text, place, period, ahead = (x[long] for x in (text, place, period, ahead))
    room = place - begin[text]
    earlier = np.flatnonzero(room >= period)
    first = np.ones(len(place), bool)
    first[earlier] = extensions.common(place[earlier] - period[earlier], place[earlier]) < period[earlier]
    text, place, period, ahead, room = (x[first] for x in (text, place, period, ahead, room))
    back, most = np.zeros(len(place), np.int64), np.minimum(room, period - 1)
    while (back < most).any():
        half = (back + most + 1) // 2
        reaches = extensions.common(place - half, place - half + period) >= half
        back, most = np.where(reaches, half, back), np.where(reaches, most, half - 1)
    start, length = room - back, ahead + period + back
    return np.stack([text, start, length, period], axis=1)[length >= np.maximum(SHORTEST, REPEATS * period)]


def find_runs(codes: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All runs in texts of word codes, as rows (text, start in it, length, period) by text, start and period.

    Text t has sizes[t] words from starts[t] on.
    """
    likely = [np.unique(text) for text, _, _ in _likely_points(codes, starts, sizes)]
    if not likely:
        return np.zeros((0, 4), np.int64)
    # Only texts with likely points are indexed, each with an end of its own.
    used = np.unique(np.concatenate(likely))
    begin = np.cumsum(sizes[used] + 1) - sizes[used] - 1
    owner, within = _spread(sizes[used] + 1)
    joined = np.where(within == sizes[used][owner], -2 - owner, codes[np.minimum(starts[used][owner] + within, len(codes) - 1)]).astype(np.int32)
    extensions = Extensions(joined)
    rows = np.concatenate([_runs_at(extensions, begin, *points) for points in _likely_points(joined, begin, sizes[used])])
    rows[:, 0] = used[rows[:, 0]]
    # A multiple of a run's period gives the same stretch again.
    rows = rows[np.lexsort((rows[:, 3], rows[:, 2], rows[:, 1], rows[:, 0]))]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:, :3] != rows[:-1, :3]).any(axis=1)
    rows = rows[new]
    return rows[np.lexsort((rows[:, 3], rows[:, 1], rows[:, 0]))]


RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _strongest(runs: np.ndarray) -> int:
    """The run with most repetitions; on ties the one that starts first, then the shortest period."""
    best = 0
    for i, (_, _, length, period) in enumerate(runs.tolist()):
        if length * int(runs[best, 3]) > int(runs[best, 2]) * period:
            best = i
    return best


def _collapsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in chunks(batches):
        words, bounds = split_words(part.column("text"))
        codes = words.dictionary_encode().indices.to_numpy().astype(np.int32)
        runs = find_runs(codes, bounds[:-1], np.diff(bounds))
        edges = np.zeros(len(words) + 1, np.int64)
        at = bounds[runs[:, 0]] + runs[:, 1]
        np.add.at(edges, at + runs[:, 3], 1)
        np.add.at(edges, at + runs[:, 2], -1)
        keep = np.cumsum(edges[:-1]) == 0
        left = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(keep)])[bounds].astype(np.int32)), words.filter(pa.array(keep)))
        of_text = np.searchsorted(runs[:, 0], np.arange(part.num_rows + 1))
        spans = pa.StructArray.from_arrays([pa.array(c) for c in runs[:, 1:].T], fields=list(RUN))
        strongest = [a + _strongest(runs[a:b]) if a < b else None for a, b in zip(of_text[:-1].tolist(), of_text[1:].tolist(), strict=True)]
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), pa.ListArray.from_arrays(pa.array(of_text.astype(np.int32)), spans), spans.take(pa.array(strongest, pa.int64())), pc.binary_join(left, " ")],
            names=["doc_id", "runs", "strongest", "collapsed"],
        )


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Find the periodic runs of docs (doc_id, text) and keep one period of each.

    Words are cut at ASCII white space and numbered from 0. A run is a stretch
    of at least 6 words and 4 times its smallest period which no neighbouring
    word continues. Returns doc_id, runs (start, length and period of each, by
    start), strongest (the run with most repetitions, null without runs) and
    collapsed (the words left, joined by a space). A null text counts as empty;
    repeated rows and rows without a doc_id are treated like others.
    """
    run = "struct<start:long,length:long,period:long>"
    return docs.select("doc_id", "text").mapInArrow(_collapsed, f"doc_id long, runs array<{run}>, strongest {run}, collapsed string")


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: the number of runs, the strongest one, and digests of all runs and of the text left."""
    line = lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])
    lines = F.concat(F.array_join(F.transform("runs", line), "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    return collapse_runs(docs).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "strongest.start",
        "strongest.length",
        "strongest.period",
        F.floor(F.lit(1000) * F.col("strongest.length") / F.col("strongest.period")).cast("long").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
