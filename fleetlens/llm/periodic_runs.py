"""Runs of words that repeat with a fixed period, and texts without the repeats.

A run is a stretch of words in which every word equals the one a period before it; it counts at least
two periods and `least` words, and neither neighbour continues it. All runs of a text are found, each
with its smallest period:

* Periods below `SHORT` words are scanned directly: a text is compared with itself, moved by the period.
* Longer periods are searched scale by scale, from P to 2 P. In every window of a text the least
  word-group hash is marked (its minimizer). Windows a period apart hold the same words, so inside a run
  the marks repeat at the distance of the period. Pairs of equal marks at such a distance are extended
  word by word to both sides.
* Word groups inside a run of a much shorter period get no mark, as they would pair with all others
  there. What they could have found lies where two runs of the same short period meet, and only there;
  these places are tried one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.words import BLOCK_BYTES, mix

LEAST_WORDS = 12
SHORT = 64
_NO_MARK = np.uint64(0xFFFFFFFFFFFFFFFF)
FOUND = "struct<runs:array<struct<start:bigint,length:bigint,period:bigint>>,collapsed:string>"


def find_runs(words: np.ndarray, least: int = LEAST_WORDS, short: int = SHORT) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, end (exclusive) and period of every run in `words` (integers), by start, then period.

    `short` is a power of two from 8 up.
    """
    floor = min(least, short // 4)
    runs = [_scan(words, p, max(floor - p, p)) for p in range(1, min(short, len(words) // 2 + 1))]
    start, end, period = _smallest(*map(np.concatenate, zip(*runs))) if runs else (np.empty(0, np.int64),) * 3
    scale, group, grams = short, 1, mix(words.astype(np.uint64) + np.uint64(1))
    while 2 * scale <= len(words):
        while group < scale // 4:
            grams = mix(grams[:-group] * np.uint64(0xD6E8FEB86659FD93) + grams[group:])
            group *= 2
        dense = (period <= group // 2) & (end - start >= group)
        at, lag = _equal_marks(grams, group, scale, start[dense], end[dense])
        seam_at, seam_lag = _seams(words, scale, start[dense], end[dense], period[dense])
        more = list(_extended(words, np.r_[at, seam_at], np.r_[lag, seam_lag]))
        if more:
            more = np.array(more, np.int64).T
            start, end, period = _smallest(*(np.r_[a, b] for a, b in zip((start, end, period), more)))
        scale *= 2
    long = end - start >= least
    start, end, period = start[long], end[long], period[long]
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]


def _scan(words: np.ndarray, lag: int, need: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stretches with period `lag`, found by comparing all words with those `lag` further on."""
    at = np.flatnonzero(words[lag:] == words[:-lag])
    if need > 1 and len(at) >= need:
        at = at[_in_stretch(at, need)]
    if len(at) < need:
        return (np.empty(0, np.int64),) * 3
    cut = np.flatnonzero(np.diff(at) != 1) + 1
    first, last = at[np.r_[0, cut]], at[np.r_[cut, len(at)] - 1]
    return first, last + 1 + lag, np.full(len(first), lag)


def _in_stretch(at: np.ndarray, need: int) -> np.ndarray:
    """Which of the ascending places `at` belong to `need` or more places in a row."""
    full = np.zeros(len(at) + 1, np.int32)
    begins = np.flatnonzero(at[need - 1 :] - at[: len(at) - need + 1] == need - 1)
    np.add.at(full, begins, 1)
    np.add.at(full, begins + need, -1)
    return np.cumsum(full[:-1]) > 0


def _smallest(start: np.ndarray, end: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each stretch once, with the smallest period it was found with."""
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    new = np.ones(len(start), bool)
    new[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    return start[new], end[new], period[new]


def _sliding(reduce: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """`reduce` over every window of `width` values; `width` is a power of two."""
    step = 1
    while step < width:
        values = reduce(values[:-step], values[step:])
        step *= 2
    return values


def _equal_marks(
    grams: np.ndarray, group: int, scale: int, start: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Places and distances of equal minimizers that lie `scale` to 2 `scale` words apart.

    `grams` are hashes of `group` words each; groups inside the given runs are left out.
    """
    inside = np.zeros(len(grams) + 1, np.int64)
    np.add.at(inside, start, 1)
    np.add.at(inside, end - group + 1, -1)
    marked = np.where(np.cumsum(inside[:-1]) > 0, _NO_MARK, grams)
    if len(marked) < group:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    pad = np.zeros(group - 1, np.uint64)
    least = _sliding(np.minimum, marked, group)
    marks = np.flatnonzero((_sliding(np.maximum, np.r_[pad, least, pad], group) == marked) & (marked != _NO_MARK))
    marks = marks[np.argsort(marked[marks], kind="stable")]
    value, places, lags, step = marked[marks], [], [], 1
    while step < len(marks):
        lag = marks[step:] - marks[:-step]
        near = (value[step:] == value[:-step]) & (lag < 2 * scale)
        if not near.any():
            break
        near &= lag >= scale
        places.append(marks[:-step][near])
        lags.append(lag[near])
        step += 1
    if not places:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    at, lag = np.concatenate(places), np.concatenate(lags)
    # A run of this scale repeats four groups or more, so the group before or after the mark repeats too.
    top = len(grams) - 1
    after = (at + group + lag <= top) & (grams[np.minimum(at + group, top)] == grams[np.minimum(at + group + lag, top)])
    before = (at >= group) & (grams[np.maximum(at - group, 0)] == grams[np.maximum(at - group + lag, 0)])
    return at[after | before], lag[after | before]


def _seams(
    words: np.ndarray, scale: int, start: np.ndarray, end: np.ndarray, period: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Places and distances to try where two runs of one short period meet out of step."""
    long = end - start >= scale
    order = np.lexsort((start[long], period[long]))
    start, end, period = start[long][order], end[long][order], period[long][order]
    meet = np.flatnonzero((period[1:] == period[:-1]) & (start[1:] <= end[:-1]))
    places, lags = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for k in meet.tolist():
        p, left_end, right = int(period[k]), int(end[k]), int(start[k + 1])
        unit, around = words[left_end - p : left_end].tobytes(), words[right : right + 2 * p - 1].tobytes()
        found = around.find(unit)
        while found % words.itemsize and found >= 0:
            found = around.find(unit, found + 1)
        if found < 0:
            continue
        step = right + found // words.itemsize - (left_end - p)
        most = min(2 * scale - 1, left_end - int(start[k]), int(end[k + 1]) - right)
        lag = np.arange(scale + (step - scale) % p, most + 1, p)
        places.append(np.minimum(left_end, int(end[k + 1]) - lag) - 1)
        lags.append(lag)
    return np.concatenate(places), np.concatenate(lags)


def _extended(words: np.ndarray, at: np.ndarray, lag: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """The whole stretch around each place that equals the words `lag` further on, if it holds two periods."""
    order = np.lexsort((at, lag))
    last_lag = reached = -1
    for x, p in zip(at[order].tolist(), lag[order].tolist()):
        if p == last_lag and x < reached:
            continue
        first, last = x - _equal_back(words, x, p), x + _equal_ahead(words, x, p)
        last_lag, reached = p, max(last, x + 1)
        if last - first >= p:
            yield first, last + p, p


def _equal_ahead(words: np.ndarray, x: int, lag: int) -> int:
    """How many words from `x` on equal those `lag` further on."""
    done, step = 0, 64
    while True:
        right = words[x + lag + done : x + lag + done + step]
        differ = np.flatnonzero(words[x + done : x + done + len(right)] != right)
        if len(differ):
            return done + int(differ[0])
        done += len(right)
        if len(right) < step:
            return done
        step *= 2


def _equal_back(words: np.ndarray, x: int, lag: int) -> int:
    """How many words before `x` equal those `lag` further on."""
    done, step = 0, 64
    while done < x:
        low = max(0, x - done - step)
        differ = np.flatnonzero(words[low : x - done] != words[low + lag : x - done + lag])
        if len(differ):
            return x - (low + int(differ[-1]) + 1)
        done, step = x - low, step * 2
    return x


def _blocks(texts: list[str | None]) -> Iterator[list[list[bytes]]]:
    """Words of consecutive texts, about `BLOCK_BYTES` of text at a time."""
    block, size = [], 0
    for text in texts:
        data = (text or "").encode()
        block.append(data.split())
        size += len(data)
        if size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def _runs_of_block(block: list[list[bytes]], least: int) -> Iterator[dict]:
    """Runs and collapsed text of each text; words of all texts are searched in one array.

    A number of its own stands after each text, so no run goes beyond it.
    """
    codes: dict[bytes, int] = {}
    sizes = np.array([len(words) for words in block])
    first = np.r_[0, np.cumsum(sizes + 1)]
    words = np.empty(first[-1], np.int64)
    for k, text in enumerate(block):
        words[first[k] : first[k + 1] - 1] = [codes.setdefault(w, len(codes)) for w in text]
        words[first[k + 1] - 1] = -1 - k
    start, end, period = find_runs(words, least)
    bounds = np.searchsorted(start, first)
    for k, text in enumerate(block):
        own = slice(bounds[k], bounds[k + 1])
        begin, stop = start[own] - first[k], end[own] - first[k]
        if len(begin):
            dropped = np.zeros(len(text) + 1, np.int64)
            np.add.at(dropped, begin + period[own], 1)
            np.add.at(dropped, stop, -1)
            text = [text[i] for i in np.flatnonzero(np.cumsum(dropped[:-1]) == 0).tolist()]
        yield {
            "runs": [
                {"start": s, "length": n, "period": p}
                for s, n, p in zip(begin.tolist(), (stop - begin).tolist(), period[own].tolist())
            ],
            "collapsed": b" ".join(text).decode(),
        }


def periodic_runs(docs: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """Runs of at least `least` words in each text of `docs` (doc_id, text), and the text without repeats.

    Returns doc_id; runs (first word counted from 0, length and smallest period of each run, by start, then
    period); and collapsed, the words that remain when every run keeps only its first period, joined by
    single blanks. A word is a run of characters other than blank, tab and line ends.

    A NULL or empty text has no runs and collapses to an empty text. Repeated rows each get their own row,
    also with a NULL doc_id. Other columns are ignored, and an empty table gives an empty result.
    """
    kind = pa.struct([
        ("runs", pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))),
        ("collapsed", pa.string()),
    ])

    @F.arrow_udf(FOUND)
    def found(texts: pa.Array) -> pa.Array:
        return pa.array([x for block in _blocks(texts.to_pylist()) for x in _runs_of_block(block, least)], kind)

    return docs.select("doc_id", found("text").alias("found")).select("doc_id", "found.*")
