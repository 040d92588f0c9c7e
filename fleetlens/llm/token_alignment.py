"""Alignment of the tokens that two vocabularies make of the same texts.

Both tokenisers read a blank and the text. Where a token of each ends at the same byte, a group ends, and
every pair of tokens in a group is a link. Links are also counted over the corpus, which shows the usual
partner of each token.

Neither vocabulary has a token that goes on over a blank after another character, so a text can be cut
before such blanks, and each piece can be aligned alone. A part of a text is described by a fragment: the
open text before its first cut, the aligned groups between its cuts, and the open text after the last one. Two
neighbouring fragments join into one, as the open texts between them become whole pieces. Joining is
associative, so very long texts are cut into byte ranges at any place, described in tasks of their own, and
joined in a tree over several tasks.
"""

from __future__ import annotations

import itertools
import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.rows import stored
from fleetlens.llm.words import BLOCK_BYTES

PART_BYTES = 1 << 16
FAN_IN = 8
FREQUENT_PAIRS = 250_000
# How the byte-level vocabulary splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_CUT = re.compile(r"(?<=\S)(?= )")
COUNTS = ["n_a", "n_b", "n_groups", "n_links"]
LINKS = "array<struct<a:int,b:int,links:bigint>>"
ALIGNED = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, pairs " + LINKS
FRAGMENT = "row bigint, part bigint, head string, is_open boolean, tail string, is_exact boolean, " + ALIGNED
_PAIRS = pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32()), ("links", pa.int64())]))
_ALIGNED = [(c, pa.int64()) for c in COUNTS] + [("groups", pa.string()), ("pairs", _PAIRS)]
_FRAGMENT = pa.schema([
    ("row", pa.int64()), ("part", pa.int64()), ("head", pa.string()), ("is_open", pa.bool_()), ("tail", pa.string()),
    ("is_exact", pa.bool_()), *_ALIGNED,
])


@dataclass
class Groups:
    """Aligned groups of a stretch of text; not exact if some tokens do not give back the text."""

    counts: np.ndarray = field(default_factory=lambda: np.zeros(4, np.int64))
    text: str = ""
    pairs: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))
    links: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))
    is_exact: bool = True


def joined(parts: list[Groups]) -> Groups:
    """Groups of neighbouring stretches as one."""
    pairs, links = _summed(np.concatenate([p.pairs for p in parts]), np.concatenate([p.links for p in parts]))
    return Groups(
        sum(p.counts for p in parts), ";".join(p.text for p in parts if p.text), pairs, links, all(p.is_exact for p in parts)
    )


def _summed(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and the sum of each one's values."""
    order = np.argsort(keys, kind="stable")
    keys, values = keys[order], values[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][: len(keys)])
    return keys[first], np.add.reduceat(values, first) if len(first) else values


class Aligner:
    """Encodes texts that start with a blank with both vocabularies and aligns the tokens."""

    def __init__(self, byte_vocabulary: str, piece_vocabulary: str):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        with open(byte_vocabulary, encoding="utf-8") as file:
            tokens = json.load(file)["model"]["vocab"]
        byte_of = _level_bytes()
        ranks = {bytes(byte_of[c] for c in t): i for t, i in tokens.items() if set(t) <= byte_of.keys()}
        ranks = {t: i for t, i in ranks.items() if t != b"<|endoftext|>"}
        self.a = Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.b = SentencePieceProcessor(model_file=piece_vocabulary)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_b = [
            bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("\u2581", " ").encode() for i, p in enumerate(pieces)
        ]
        self.blank = self.b.piece_to_id("\u2581")
        self.size_a = np.zeros(max(tokens.values()) + 1, np.int64)
        self.size_a[list(ranks.values())] = [len(t) for t in ranks]
        self.size_b = np.array([len(x) for x in self.bytes_b])
        self.n_ids = max(len(self.size_a), len(self.size_b))
        self.signs = np.array([sign + str(i) for sign in ";|," for i in range(self.n_ids)], object)

    def text(self, text: str) -> Groups:
        return self.texts([text])[0]

    def texts(self, texts: list[str]) -> list[Groups]:
        """The groups of each text."""
        all_a = [self.a.encode_ordinary(t) for t in texts]
        all_b = [ids or [self.blank] for ids in self.b.encode([t[1:] for t in texts], num_threads=1)]
        exact = [b"".join([self.bytes_b[i] for i in ids]) == t.encode() for t, ids in zip(texts, all_b)]
        all_a = [ids if ok else [] for ids, ok in zip(all_a, exact)]
        all_b = [ids if ok else [] for ids, ok in zip(all_b, exact)]
        to_a, to_b = (np.cumsum([0, *[len(ids) for ids in side]]) for side in (all_a, all_b))
        a, b = (np.fromiter(itertools.chain.from_iterable(side), np.int64) for side in (all_a, all_b))
        end_a, end_b = np.cumsum(self.size_a[a]), np.cumsum(self.size_b[b])
        closes_a, closes_b = _is_in(end_a, end_b), _is_in(end_b, end_a)
        group_a, group_b = np.cumsum(closes_a) - closes_a, np.cumsum(closes_b) - closes_b
        last = np.r_[0, np.cumsum(closes_a)][to_a]  # groups up to the end of each text
        bounds, keys, links = self._links(a, b, group_a, group_b, last)
        signs = self._signs(a, b, group_a, group_b)
        out = []
        for k, ok in enumerate(exact):
            own = slice(bounds[k], bounds[k + 1])
            n_a, n_b = to_a[k + 1] - to_a[k], to_b[k + 1] - to_b[k]
            line = "".join(signs[to_a[k] + to_b[k] : to_a[k + 1] + to_b[k + 1]].tolist())
            counts = np.array([n_a, n_b, last[k + 1] - last[k], links[own].sum()])
            out.append(Groups(counts, line[1:], keys[own], links[own], ok))
        return out

    def _links(self, a, b, group_a, group_b, last) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Linked pairs of each text with their number of links: bounds per text, a << 32 | b, links.

        Equal tokens of a group are counted first, so a long group of few tokens makes few pairs.
        """
        (own, times), (other, others) = (
            _summed(group * self.n_ids + ids, np.ones(len(ids), np.int64)) for group, ids in ((group_a, a), (group_b, b))
        )
        partners = np.bincount(other // self.n_ids, minlength=last[-1])
        first = np.cumsum(partners) - partners
        n = partners[own // self.n_ids]
        left = np.repeat(np.arange(len(own)), n)
        right = np.arange(len(left)) - np.repeat(np.cumsum(n) - n, n) + first[own[left] // self.n_ids]
        text = np.searchsorted(last, own[left] // self.n_ids, side="right") - 1
        pairs = own[left] % self.n_ids * self.n_ids + other[right] % self.n_ids
        keys, links = _summed(text * self.n_ids**2 + pairs, times[left] * others[right])
        bounds = np.searchsorted(keys, np.arange(len(last)) * self.n_ids**2)
        pairs = keys % self.n_ids**2
        return bounds, pairs // self.n_ids << 32 | pairs % self.n_ids, links

    def _signs(self, a, b, group_a, group_b) -> np.ndarray:
        """All token numbers with the sign before each: ';' opens a group, '|' its second side, ',' the next token."""
        codes = np.empty(len(a) + len(b), np.int64)
        n_groups = int(group_a[-1]) + 1 if len(a) else 0
        until_a, until_b = (np.cumsum(np.bincount(g, minlength=n_groups)) for g in (group_a, group_b))
        for ids, group, before, sign in ((a, group_a, np.r_[0, until_b][group_a], 0), (b, group_b, until_a[group_b], 1)):
            opens = np.r_[True, group[1:] != group[:-1]][: len(group)]
            codes[np.arange(len(ids)) + before] = np.where(opens, sign, 2) * self.n_ids + ids
        return self.signs[codes]


def _is_in(values: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Which of the ascending `values` occur among the ascending `others`."""
    if not len(others):
        return np.zeros(len(values), bool)
    return others[np.minimum(np.searchsorted(others, values), len(others) - 1)] == values


def _level_bytes() -> dict[str, int]:
    """Characters of byte-level tokens: printable bytes stand for themselves, the others for U+0100 and up, in order."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + k): b for k, b in enumerate(others)}


@lru_cache(maxsize=1)
def _aligner(byte_file: str, piece_file: str) -> Aligner:
    return Aligner(SparkFiles.get(byte_file), SparkFiles.get(piece_file))


def _blocks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Rows of a batch (text last) in runs of about `BLOCK_BYTES` of text."""
    size = pc.fill_null(pc.binary_length(batch.column(batch.num_columns - 1)), 0).to_numpy()
    run = np.cumsum(size) // BLOCK_BYTES
    bounds = np.r_[0, np.flatnonzero(np.diff(run)) + 1, batch.num_rows]
    for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        yield batch.slice(low, high - low)


@dataclass
class Fragment:
    """Part of a text: open text, and unless it `is_open` as a whole, aligned groups and open text after them."""

    head: str
    is_open: bool = True
    groups: Groups = field(default_factory=Groups)
    tail: str = ""

    @staticmethod
    def of(text: str, aligner: Aligner) -> Fragment:
        cuts = [m.start() for m in _CUT.finditer(text)]
        if not cuts:
            return Fragment(text)
        middle = text[cuts[0] : cuts[-1]]
        return Fragment(text[: cuts[0]], False, aligner.text(middle) if middle else Groups(), text[cuts[-1] :])

    def then(self, other: Fragment, aligner: Aligner) -> Fragment:
        """This part and the one right after it as one."""
        if self.is_open:
            return Fragment(self.head + other.head, other.is_open, other.groups, other.tail)
        if other.is_open:
            return Fragment(self.head, False, self.groups, self.tail + other.head)
        between = aligner.text(self.tail + other.head)
        return Fragment(self.head, False, joined([self.groups, between, other.groups]), other.tail)

    def closed(self, aligner: Aligner) -> Groups:
        """The groups of a fragment that holds a whole text."""
        if self.is_open:
            return aligner.text(self.head)
        return joined([aligner.text(self.head), self.groups, aligner.text(self.tail)])


def _columns(found: list[Groups]) -> list[pa.Array]:
    """Groups as Arrow columns; those that are not exact are empty."""
    offsets = np.cumsum([0, *[len(g.pairs) for g in found]]).astype(np.int32)
    pairs = np.concatenate([np.empty(0, np.int64), *[g.pairs for g in found]])
    links = np.concatenate([np.empty(0, np.int64), *[g.links for g in found]])
    fields = [(pairs >> 32).astype(np.int32), (pairs & 0xFFFFFFFF).astype(np.int32), links]
    lists = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays([pa.array(x) for x in fields], fields=list(_PAIRS.value_type)))
    counts = np.array([g.counts for g in found], np.int64).reshape(-1, 4)
    return [*[pa.array(counts[:, k]) for k in range(4)], pa.array([g.text for g in found], pa.string()), lists]


def _exact(groups: Groups) -> Groups:
    return groups if groups.is_exact else Groups()


def _frame(rows: list[int], parts: list[int], found: list[Fragment]) -> pa.RecordBatch:
    own = [
        pa.array(rows, pa.int64()), pa.array(parts, pa.int64()), pa.array([f.head for f in found], pa.string()),
        pa.array([f.is_open for f in found], pa.bool_()), pa.array([f.tail for f in found], pa.string()),
        pa.array([f.groups.is_exact for f in found], pa.bool_()),
    ]
    return pa.RecordBatch.from_arrays([*own, *_columns([f.groups for f in found])], schema=_FRAGMENT)


def _fragments(table: pa.Table) -> list[Fragment]:
    """The fragments in a table, in the order of their parts."""
    out = []
    for r in table.sort_by("part").to_pylist():
        pairs = np.array([(p["a"] << 32 | p["b"], p["links"]) for p in r["pairs"]], np.int64).reshape(-1, 2)
        groups = Groups(np.array([r[c] for c in COUNTS]), r["groups"], pairs[:, 0], pairs[:, 1], r["is_exact"])
        out.append(Fragment(r["head"], r["is_open"], groups, r["tail"]))
    return out


def byte_ranges(text: str, size: int) -> Iterator[str]:
    """A text in parts of about `size` bytes, cut between characters."""
    data, low = text.encode(), 0
    while low < len(data):
        high = min(low + size, len(data))
        while high < len(data) and data[high] & 0xC0 == 0x80:
            high += 1
        yield data[low:high].decode()
        low = high


def _of_long_texts(docs: DataFrame, files: tuple[str, str], part_bytes: int) -> DataFrame:
    """row and ALIGNED of each text, put together from fragments in a tree of tasks."""

    @F.arrow_udf("array<string>")
    def ranges(texts: pa.Array) -> pa.Array:
        return pa.array([list(byte_ranges(" " + t, part_bytes)) for t in texts.to_pylist()], pa.list_(pa.string()))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, part, text in zip(*(c.to_pylist() for c in batch.columns)):
                yield _frame([row], [part], [Fragment.of(text, _aligner(*files))])

    def join(table: pa.Table) -> pa.Table:
        found = _fragments(table)
        whole = found[0]
        for other in found[1:]:
            whole = whole.then(other, _aligner(*files))
        return pa.Table.from_batches([_frame(table["row"][:1].to_pylist(), [table["part"][0].as_py() // FAN_IN], [whole])])

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_exact(f.closed(_aligner(*files))) for f in _fragments(pa.Table.from_batches([batch]).set_column(1, "part", pa.array(range(len(batch)))))]
            yield pa.RecordBatch.from_arrays([batch.column("row"), *_columns(found)], schema=pa.schema([("row", pa.int64()), *_ALIGNED]))

    parts = stored(docs.select("row", F.posexplode(ranges("text")).alias("part", "text")), "text-parts")
    parts = parts.select("row", F.col("part").cast("bigint").alias("part"), "text").repartition("row", "part")
    found = stored(parts.mapInArrow(describe, FRAGMENT), "text-fragments")
    while (found.agg(F.max("part")).first()[0] or 0) > 0:
        found = stored(found.groupBy("row", F.floor(F.col("part") / FAN_IN)).applyInArrow(join, FRAGMENT), "text-fragments")
    return found.mapInArrow(close, f"row bigint, {ALIGNED}")


def aligned(docs: DataFrame, byte_vocabulary: str, piece_vocabulary: str, row: str = "row_number", part_bytes: int = PART_BYTES) -> DataFrame:
    """Token groups of each of `docs` (doc_id, text and the row number column `row`).

    `byte_vocabulary` (A) is a byte-level BPE file, `piece_vocabulary` (B) a SentencePiece model with byte
    fallback. Returns the row number, doc_id, n_a, n_b, n_groups and n_links; groups, the token numbers as
    `a1,a2|b1;a3|b2,b3`; and pairs, each linked pair of token numbers with its number of links.

    A NULL or empty text has no tokens: its counts are 0, groups is empty. So has a text that one of the
    tokenisers does not give back byte for byte. Special tokens are read as plain text. Texts over
    `part_bytes` are aligned in parts. Repeated rows and doc_ids each get their own row. Other columns are
    ignored, and an empty table gives an empty result.
    """
    for path in (byte_vocabulary, piece_vocabulary):
        docs.sparkSession.sparkContext.addFile(path)
    files = (os.path.basename(byte_vocabulary), os.path.basename(piece_vocabulary))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (block for batch in batches for block in _blocks(batch)):
            texts = rows.column("text").to_pylist()
            found = iter(_aligner(*files).texts([" " + t for t in texts if t]))
            columns = _columns([_exact(next(found)) if t else Groups() for t in texts])
            yield pa.RecordBatch.from_arrays([*rows.columns[:2], *columns], names=["row", "doc_id", *[c for c, _ in _ALIGNED]])

    docs = docs.select(F.col(row).alias("row"), "doc_id", "text")
    is_long = F.coalesce(F.octet_length("text") > part_bytes, F.lit(False))
    short = docs.where(~is_long).mapInArrow(align, f"row bigint, doc_id {docs.schema['doc_id'].dataType.simpleString()}, {ALIGNED}")
    long = docs.where(is_long)
    long = long.select("row", "doc_id").join(_of_long_texts(long, files, part_bytes), "row")
    return short.unionByName(long).withColumnRenamed("row", row)


def with_corpus_links(found: DataFrame, row: str = "row_number") -> DataFrame:
    """Adds to the rows of `aligned` how usual their links are; `found` should be a stored table.

    A pair counts as often as there are documents that hold it. count_sum adds up the counts of all links of a
    document; n_best is the number of links whose pair is the most frequent one of its A token, or shares
    that place. Both are 0 without links.

    Pairs that make up a good share of all rows would crowd into one task. There are at most
    `FREQUENT_PAIRS` of them, so they go to every task, and only the others are joined by a shuffle.
    """
    links = found.select(F.col(row).alias("row"), F.explode("pairs").alias("p")).select("row", "p.*")
    counts = stored(links.groupBy("a", "b").agg(F.count("*").alias("docs")), "linked-pairs")
    total = counts.agg(F.sum("docs")).first()[0] or 0
    highest = counts.groupBy("a").agg(F.max("docs").alias("most"))
    counts = counts.join(F.broadcast(highest), "a").select("a", "b", "docs", (F.col("docs") == F.col("most")).alias("is_best"))
    is_frequent = F.col("docs") * FREQUENT_PAIRS > total
    frequent = F.broadcast(counts.where(is_frequent))
    scores = [
        F.sum(F.when(F.col("is_best"), F.col("links")).otherwise(0)).alias("n_best"), F.sum(F.col("docs") * F.col("links")).alias("count_sum"),
    ]
    usual = links.join(frequent, ["a", "b"]).groupBy("row").agg(*scores)
    rare = links.join(frequent, ["a", "b"], "left_anti").join(counts.where(~is_frequent), ["a", "b"]).groupBy("row").agg(*scores)
    sums = usual.union(rare).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return found.join(sums.withColumnRenamed("row", row), row, "left").fillna(0, ["n_best", "count_sum"])
