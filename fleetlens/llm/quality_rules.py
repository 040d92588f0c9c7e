"""Quality rules for documents: repetition, length and tokeniser fertility.

A public vocabulary with byte fallback splits ordinary prose into few, varied pieces. Markup,
shouting, lists of symbols and text in a broken encoding take more pieces per character, more single
bytes, or the same few pieces again and again. Three figures show that: characters per token, the
share of byte tokens, and the entropy of the document's tokens. What is ordinary depends on the
language, so each language (or script, where the language is unknown) has its own bands, set from
the median and quartiles over all documents of that language.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm import words as W
from fleetlens.llm.rows import stored, unused_name

MIN_WORDS, MAX_REPEATED = 50, 50
BAND_WIDTH = 2.5
SHORT_TOKENS = 200
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_tokens", "n_byte_tokens"]
SCRIPTS = ["Latin", "Cyrillic", "Greek", "Arabic", "Hebrew", "Devanagari", "Han", "Hiragana", "Katakana", "Hangul", "Thai"]
_SYMBOL = np.zeros(256, np.int64)
_SYMBOL[list(b"#*$%&|<>")] = 1


@lru_cache(maxsize=1)
def _vocabulary(file: str):
    """The tokeniser, and which of its tokens stand for one byte."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=SparkFiles.get(file))
    return model, np.array([model.is_byte(i) for i in range(model.get_piece_size())])


def _repeats(text: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which items have an equal one in the same text, and which have an equal one before them."""
    keys = W.mix(hashes + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys, kind="stable")
    equal = keys[order][1:] == keys[order][:-1]
    later, any_ = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:][equal]] = True
    any_[order[1:][equal]] = True
    any_[order[:-1][equal]] = True
    return any_, later


def _per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=sums[1:])
    return sums[bounds[1:]] - sums[bounds[:-1]]


def measure_words(words: W.Words, model, is_byte: np.ndarray) -> list[np.ndarray]:
    """The columns of COUNTS, then the token entropy in bits, for each text."""
    hashes = W.span_hashes(words.data, words.start, words.end)
    bounds = words.bounds()
    chars = np.zeros(len(words.data) + 1, np.int64)
    np.cumsum((words.data & 0xC0) != 0x80, out=chars[1:])

    breaks = np.flatnonzero(words.data == 0x0A)
    starts = np.unique(np.r_[words.offsets[:-1], breaks + 1])
    starts = starts[starts < len(words.data)]
    line_text = np.searchsorted(words.offsets, starts, side="right") - 1
    ends = np.minimum(words.offsets[line_text + 1], np.r_[breaks, len(words.data)][np.searchsorted(breaks, starts)])
    worded = np.searchsorted(words.start, starts) < np.searchsorted(words.start, ends)
    starts, ends, line_text = starts[worded], ends[worded], line_text[worded]
    _, again = _repeats(line_text, W.span_hashes(words.data, starts, ends))

    grams, at = W.ngrams(words, hashes, 3)
    found, _ = _repeats(words.text[at], grams)
    repeated = np.zeros(len(hashes), bool)
    for k in range(3):
        repeated[at[found] + k] = True

    _, first, inverse = np.unique(hashes, return_index=True, return_inverse=True)
    raw = words.data.tobytes()
    pieces = model.encode([raw[a:b].decode("utf-8", "replace") for a, b in zip(words.start[first].tolist(), words.end[first].tolist())])
    lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
    flat = np.fromiter((t for p in pieces for t in p), np.int64, int(lengths.sum()))
    piece_start = np.cumsum(lengths) - lengths
    n_tokens = lengths[inverse]
    ends_at = np.cumsum(n_tokens)
    tokens = flat[np.arange(ends_at[-1] if len(ends_at) else 0) + np.repeat(piece_start[inverse] - ends_at + n_tokens, n_tokens)]
    token_text = np.repeat(words.text, n_tokens)
    kinds, counts = np.unique(token_text * len(is_byte) + tokens, return_counts=True)
    kind_text = kinds // len(is_byte)
    per_text = np.bincount(token_text, minlength=words.n_texts)
    share = counts / per_text[kind_text]
    entropy = np.bincount(kind_text, -share * np.log2(share), words.n_texts)
    return [
        np.diff(bounds), _per_text(chars[words.end] - chars[words.start], bounds),
        _per_text(_SYMBOL[words.data], words.offsets), np.bincount(line_text[again], minlength=words.n_texts),
        _per_text(repeated, bounds), per_text, np.bincount(token_text[is_byte[tokens]], minlength=words.n_texts), entropy,
    ]


def measures(text: Column, vocabulary: str) -> Column:
    """Struct with COUNTS and token_entropy of a text; `vocabulary` is a file sent to all tasks."""
    names = [*COUNTS, "token_entropy"]

    @F.arrow_udf("struct<" + ",".join(f"{c}:bigint" for c in COUNTS) + ",token_entropy:double>")
    def measured(texts: pa.Array) -> pa.Array:
        found = [measure_words(words, *_vocabulary(vocabulary)) for _, _, words in W.blocks(texts)]
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.empty(0)] * len(names)
        kinds = [pa.int64()] * len(COUNTS) + [pa.float64()]
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return measured(text)


def script(text: Column) -> Column:
    """Script of the first letter, or 'other'."""
    letter = F.regexp_extract(text, r"\p{L}", 0)
    out = F.lit("other")
    for name in reversed(SCRIPTS):
        out = F.when(letter.rlike(rf"\p{{Is{name}}}"), name).otherwise(out)
    return out


FIGURES = {
    "chars_per_token": "word_chars / nullif(n_tokens, 0)",
    "byte_share": "n_byte_tokens / nullif(n_tokens, 0)",
    "token_entropy": "token_entropy / nullif(log2(n_tokens + 1), 0)",
}


def judged(docs: DataFrame, vocabulary_path: str, band_width: float = BAND_WIDTH, out: str = "quality") -> DataFrame:
    """`docs` (text, lang) with one more column `out`, a struct of all figures and the verdict.

    Its fields: COUNTS; chars_per_token, byte_share and token_entropy (as a share of the most that
    many tokens can have); base_failed (fewer than 50 words, or more than half of the words in
    repeated three-word windows); and kept. Kept documents pass the base rule and lie within
    `band_width` quartile distances of their language's median in each figure; short texts vary more,
    so their bands are wider, by the root of 1 + 200 / tokens. A high value of chars_per_token or
    token_entropy and a low byte_share are never held against a document.

    A NULL or empty text has no words and fails. Where lang is NULL the script decides. Repeated rows
    count each. A column of `docs` that is called `out` is replaced, the others pass unchanged, and an empty
    table gives an empty result.
    """
    docs.sparkSession.sparkContext.addFile(vocabulary_path)
    columns = [F.col(f"`{c}`") for c in docs.columns if c.lower() != out.lower()]
    group = F.coalesce(F.concat(F.lit("language "), F.col("lang")), F.concat(F.lit("script "), script(F.col("text"))))
    counted = docs.select(*columns, measures(F.col("text"), vocabulary_path.rsplit("/", 1)[-1]).alias(out), group.alias(unused_name(docs, "group")))
    group_name = counted.columns[-1]
    figures = {k: F.expr("coalesce(" + _within(v, out) + ", 0D)") for k, v in FIGURES.items()}
    failed = (F.col(f"{out}.n_words") < MIN_WORDS) | (100 * F.col(f"{out}.n_repeat_words") > MAX_REPEATED * F.col(f"{out}.n_words"))
    counted = stored(counted.select(*columns, group_name, F.struct(
        *[F.col(f"{out}.{c}").alias(c) for c in COUNTS], *[v.alias(k) for k, v in figures.items()], failed.alias("base_failed")
    ).alias(out)), "quality-figures")
    bands = counted.where(~F.col(f"{out}.base_failed")).groupBy(group_name).agg(
        *[F.percentile_approx(f"{out}.{k}", [0.25, 0.5, 0.75], 10_000).alias(f"{k}_q") for k in FIGURES]
    )
    limits = {r[0]: {k: _band(r[f"{k}_q"], band_width) for k in FIGURES} for r in bands.collect()}
    inside = ~F.col(f"{out}.base_failed")
    for k in FIGURES:
        value = F.col(f"{out}.{k}")
        pairs = [F.lit(x) for g, v in limits.items() for x in (g, F.array(*map(F.lit, v[k])))]
        band = F.element_at(F.create_map(*pairs), F.col(group_name)) if pairs else F.array(F.lit(0.0), F.lit(0.0))
        width = band[1] * F.sqrt(1 + SHORT_TOKENS / F.greatest(F.col(f"{out}.n_tokens"), F.lit(1)))
        fits = value <= band[0] + width if k == "byte_share" else value >= band[0] - width
        inside = inside & F.coalesce(fits, F.lit(True))
    return counted.select(*columns, F.col(out).withField("kept", inside).alias(out))


def _within(expression: str, out: str) -> str:
    return re.sub("word_chars|n_byte_tokens|n_tokens|token_entropy", lambda m: f"`{out}`.{m[0]}", expression)


def _band(quartiles: list[float], width: float) -> tuple[float, float]:
    """Median of a figure, and how far from it a long text may lie."""
    low, middle, high = quartiles
    return middle, width * max(high - low, 0.02 * middle, 0.002)


def without_low_quality(docs: DataFrame, vocabulary_path: str, **options) -> DataFrame:
    """The documents that pass all rules; columns stay as they are."""
    out = unused_name(docs, "quality")
    return judged(docs, vocabulary_path, out=out, **options).where(F.col(f"{out}.kept")).select(*[f"`{c}`" for c in docs.columns])
