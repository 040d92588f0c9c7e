"""Periodic runs against brute force, on small made-up texts."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlens.llm import queries
from fleetlens.llm.periodic_runs import find_runs, periodic_runs


def plain_runs(words, least=12):
    """Every stretch with its smallest period, by comparing the words at every distance."""
    found = {}
    for p in range(1, len(words) // 2 + 1):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            if j - i >= p and j + p - i >= least:
                found.setdefault((i, j + p), p)
            i = j + 1
    return sorted((s, e, p) for (s, e), p in found.items())


def repetitive(rng, n):
    """Words built by repeating, cutting and joining earlier parts."""
    words = [rng.randrange(3) for _ in range(rng.randrange(1, 8))]
    while len(words) < n:
        a = rng.randrange(len(words))
        part = words[a : a + rng.randrange(1, 60)]
        words += rng.choice([part * rng.randrange(1, 9), part[::-1], [rng.randrange(4)]])
    return words[:n]


@pytest.mark.parametrize("short", [8, 16, 64])
def test_all_runs_are_found(short):
    rng = random.Random(short)
    for _ in range(250):
        words = repetitive(rng, rng.randrange(1, 500))
        got = find_runs(np.array(words, np.int64), short=short)
        assert sorted(zip(*(x.tolist() for x in got))) == plain_runs(words)


def test_runs_of_two_short_periods_that_meet_out_of_step():
    words = np.array([1, 0] * 150 + [0, 1] * 150, np.int64)
    got = find_runs(words, short=8)
    assert sorted(zip(*(x.tolist() for x in got))) == plain_runs(words.tolist())


def test_one_word_and_one_long_line_repeated_many_times():
    line = list(range(1000))
    words = np.array([7] * 50_000 + line * 50, np.int64)
    start, end, period = find_runs(words)
    assert list(zip(start, end, period)) == [(0, 50_000, 1), (50_000, 100_000, 1000)]


def test_texts_and_their_digests(spark):
    rng = random.Random(5)
    texts = [None, "", " \n", "one", "la " * 40 + "é end", " ".join(f"v{i}" for i in range(90)) * 2]
    texts += [" \t".join(f"w{x}" for x in repetitive(rng, rng.randrange(1, 400))) for _ in range(40)]
    rows = [(i if i != 3 else None, t, "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, runs string")
    found = {r["doc_id"]: r for r in periodic_runs(docs).collect()}
    digests = {r["doc_id"]: r for r in queries.run_digests(docs).collect()}
    assert len(found) == len(texts)
    for doc_id, text, _ in rows:
        words = (text or "").encode().split()
        runs = plain_runs(words)
        dropped = {i for s, e, p in runs for i in range(s + p, e)}
        assert [(r["start"], r["start"] + r["length"], r["period"]) for r in found[doc_id]["runs"]] == runs
        assert found[doc_id]["collapsed"] == b" ".join(w for i, w in enumerate(words) if i not in dropped).decode()
        best = min(runs, key=lambda r: (r[0] - r[1], r[0], r[2]), default=None)
        want = (best[0], best[1] - best[0], best[2], 1000 * (best[1] - best[0]) // best[2]) if best else (None,) * 4
        got = digests[doc_id]
        assert (got["start"], got["length"], got["period"], got["exponent_milli"]) == want
        assert got["n_runs"] == len(runs)
        lines = "".join(f"{s},{e - s},{p}\n" for s, e, p in runs)
        assert got["runs_sha256"] == spark.range(1).select(F.sha2(F.lit(lines), 256)).first()[0]
    assert periodic_runs(docs.limit(0)).count() == 0
