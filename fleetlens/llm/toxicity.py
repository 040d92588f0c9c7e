"""Toxicity scores from the nearest labelled examples, with the examples as evidence.

A bounded sample of labelled texts is indexed. Its vocabulary is made of the words and word beginnings
that occur clearly more often in toxic examples than in others. A text's score comes from the examples
with the highest TF-IDF cosine, which vote by their cosine. The index holds, for each term and block of
examples, the largest weight; blocks that cannot beat the examples already found are skipped, and the
result is still exact.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.rows import labelled_sample

EXAMPLES = 8_000
VOCABULARY = 2_000
NEIGHBOURS = 15
PRIOR = 0.5
BLOCK = 64
STEMS = (4, 6, 8)
LEAST_EVIDENCE = 30.0
LEAST_LIFT = 3.0
WORD = re.compile(r"[^\W\d_]+")


def terms(word: str) -> list[str]:
    """The word itself and its beginnings of 4, 6 and 8 letters, marked by a trailing hyphen."""
    return [word, *(word[:n] + "-" for n in STEMS if n <= len(word))]


def evidence(toxic: np.ndarray, other: np.ndarray, n_toxic: int, n_other: int) -> np.ndarray:
    """Likelihood-ratio statistic of a term's document counts in toxic and other examples."""
    total = n_toxic + n_other
    out = np.zeros(len(toxic))
    for seen, size in ((toxic, n_toxic), (other, n_other)):
        for a, b in ((seen, toxic + other), (size - seen, total - toxic - other)):
            expected = b * size / total
            out += 2 * np.where(a > 0, a * np.log(np.maximum(a, 1) / np.maximum(expected, 1e-12)), 0)
    return out


class Index:
    """Inverted index of labelled examples with the largest weight of each term in each block."""

    def __init__(self, texts: list[str], labels: list[int], ids: list[int], vocabulary: int = VOCABULARY):
        self.ids = np.array(ids, np.int64)
        self.labels = np.array(labels, np.float64)
        found = [Counter(WORD.findall((t or "").lower())) for t in texts]
        seen: tuple[Counter, Counter] = (Counter(), Counter())
        for words, label in zip(found, labels):
            seen[label].update({t for w in words for t in terms(w)})
        names = sorted(seen[1].keys() | seen[0].keys()) if labels else []
        counts = [np.array([c[t] for t in names], float) for c in seen]
        n_toxic, n_other = sum(labels), len(labels) - sum(labels)
        strong = evidence(counts[1], counts[0], n_toxic, n_other) if names else np.zeros(0)
        strong[counts[1] * n_other < LEAST_LIFT * counts[0] * n_toxic] = 0
        best = np.lexsort((np.arange(len(names)), -strong))[:vocabulary]
        best = best[strong[best] >= LEAST_EVIDENCE]
        self.term = {names[i]: k for k, i in enumerate(best)}
        self.known: dict[str, tuple[int, ...]] = {}
        self.idf = np.log((1 + len(texts)) / (1 + counts[0][best] + counts[1][best])) + 1 if names else np.zeros(0)
        vectors = [self.vector(words) for words in found]
        self._build(vectors)
        self.known.clear()
        empty = np.array([not len(v[0]) for v in vectors], bool)
        mean = self.labels.mean() if len(labels) else 0.0
        #: Chance of a text without any known term, and of any text.
        self.plain = float((self.labels[empty].sum() + mean) / (empty.sum() + 1)) if len(labels) else 0.0
        self.mean = float(mean)

    def _build(self, vectors: list[tuple[np.ndarray, np.ndarray]]) -> None:
        keys = [tuple(v[0]) for v in vectors]
        order = sorted(range(len(vectors)), key=keys.__getitem__)
        self.ids, self.labels = self.ids[order], self.labels[order]
        n_blocks = max(1, -(-len(order) // BLOCK))
        example = np.repeat(np.arange(len(order)), [len(vectors[i][0]) for i in order])
        term = np.concatenate([vectors[i][0] for i in order] + [np.zeros(0, np.int64)])
        weight = np.concatenate([vectors[i][1] for i in order] + [np.zeros(0)])
        self.most = np.zeros((len(self.term), n_blocks))
        np.maximum.at(self.most, (term, example // BLOCK), weight)
        by_term = np.lexsort((example, term))
        self.example, self.weight = example[by_term], weight[by_term]
        cell = term[by_term] * n_blocks + self.example // BLOCK
        self.start = np.searchsorted(cell, np.arange(len(self.term) * n_blocks + 1))

    def vector(self, words: Counter) -> tuple[np.ndarray, np.ndarray]:
        """Known terms of a text, in order, and their TF-IDF weights scaled to length 1."""
        counts: Counter = Counter()
        if len(self.known) > 500_000:
            self.known.clear()
        for word, n in words.items():
            own = self.known.get(word)
            if own is None:
                own = self.known[word] = tuple(self.term[t] for t in terms(word) if t in self.term)
            for k in own:
                counts[k] += n
        known = np.array(sorted(counts), np.int64)
        weights = (1 + np.log([counts[k] for k in known.tolist()])) * self.idf[known] if len(known) else np.zeros(0)
        return known, weights / (np.linalg.norm(weights) or 1)

    def nearest(self, known: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The k examples with the highest cosine above 0; ties go to the smaller doc_id."""
        n_blocks = self.most.shape[1]
        bound = weights @ self.most[known]
        at, cosines = np.zeros(0, np.int64), np.zeros(0)
        for block in np.argsort(-bound, kind="stable"):
            if bound[block] <= 0 or len(at) == k and bound[block] < cosines[-1] - 1e-12:
                break
            sums = np.zeros(BLOCK)
            for t, w in zip(known.tolist(), weights):
                a, b = self.start[t * n_blocks + block], self.start[t * n_blocks + block + 1]
                sums[self.example[a:b] - block * BLOCK] += w * self.weight[a:b]
            hit = np.flatnonzero(sums > 0)
            at, cosines = np.r_[at, hit + block * BLOCK], np.r_[cosines, sums[hit]]
            best = np.lexsort((self.ids[at], -np.round(cosines, 12)))[:k]
            at, cosines = at[best], cosines[best]
        return at, cosines

    def score(self, text: str | None, k: int, memory: dict) -> tuple[float, list[int], list[float]]:
        known, weights = self.vector(Counter(WORD.findall((text or "").lower())))
        if not len(known):
            return self.plain, [], []
        key = known.tobytes() + weights.tobytes()
        if key not in memory:
            if len(memory) >= 50_000:
                memory.clear()
            at, cosines = self.nearest(known, weights, k)
            votes = cosines**2
            chance = (votes @ self.labels[at] + PRIOR * self.mean) / (votes.sum() + PRIOR)
            memory[key] = float(chance), self.ids[at].tolist(), cosines.tolist()
        return memory[key]


def fit(docs: DataFrame, labels: DataFrame, examples: int = EXAMPLES, vocabulary: int = VOCABULARY) -> Index:
    """Index `examples` labelled texts at most: rows of `labels` (doc_id, toxic) with their `docs` (doc_id, text).

    Rows whose doc_id or label is NULL are no examples, and equal texts count once, so that copies do
    not make all their words look toxic.
    """
    sample = labelled_sample(labels, "toxic", examples)
    sample = docs.select("doc_id", "text").join(sample, "doc_id").toArrow().sort_by("doc_id")
    texts, labels, ids = (sample[c].to_pylist() for c in ("text", "toxic", "doc_id"))
    first = list({(t, y): i for i, (t, y) in reversed(list(enumerate(zip(texts, labels))))}.values())
    return Index([texts[i] for i in first], [labels[i] for i in first], [ids[i] for i in first], vocabulary)


def scored(docs: DataFrame, index: Index, neighbours: int = NEIGHBOURS) -> DataFrame:
    """`docs` (with text) and one more column `toxicity`: score, and evidence (doc_id, cosine).

    The score is the chance that the text is toxic, from 0 to 1. NULL and empty texts, like all texts
    without a known term, get the rate of such texts among the examples. Repeated rows get equal
    scores. An index without examples gives 0. An empty table stays empty, and a column of `docs` that is
    called `toxicity` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(index)

    @F.arrow_udf("struct<score:double,evidence:array<struct<doc_id:bigint,cosine:double>>>")
    def score(texts: pa.Array) -> pa.Array:
        memory, model = {}, shared.value
        found = [model.score(text.as_py(), neighbours, memory) for text in texts]
        offsets = np.cumsum([0, *(len(f[1]) for f in found)]).astype(np.int32)
        pairs = pa.StructArray.from_arrays(
            [pa.array([i for f in found for i in f[1]], pa.int64()), pa.array([c for f in found for c in f[2]], pa.float64())], ["doc_id", "cosine"]
        )
        return pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.float64()), pa.ListArray.from_arrays(offsets, pairs)], ["score", "evidence"])

    return docs.withColumn("toxicity", score("text"))
