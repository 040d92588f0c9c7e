"""Find benchmark questions in documents, also with other numbers, names and units.

Numbers, names and units in a text are slots; with placeholders in their place, the text becomes a
template. Windows of eight template words are joined by hash. Added or missing words split a copy into runs
of windows, which are put together again. Where they cover enough of an item, the slots are compared: a
question asked again with other values replaces each value by the same new one throughout, while a chance
match does not. Windows of the plain words find verbatim copies and excerpts. Everything here is a DataFrame
expression; no Python runs in tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.expressions import let
from fleetlens.llm.rows import stored, unused_name, with_row_numbers

WINDOW, LEAST_LITERAL = 8, 4
COVERAGE, CONSISTENCY = 0.5, 0.8
# So many words in a row, word for word, are an excerpt and not a turn of phrase.
EXCERPT = 13
BROADCAST_BYTES = 64 << 20
NUMBER, NAME, UNIT = "0", "<name>", "<unit>"
NAME_WORD = r"\p{Lu}\p{M}*+\p{Ll}[\p{L}\p{M}]*+"
# Stands between the words of one name, where texts are not split into words.
JOINT = "\u00a0"
# Units of length, weight, volume, time, speed, temperature, data and money that may follow a number.
UNITS = (
    "mm|cm|m|km|in|ft|yd|mi|inches|feet|yards|miles|meters|metres|kilometers|kilometres|mg|g|kg|t|oz|lb|lbs|pounds|grams|kilograms|tons"
    "|ml|l|liters|litres|gallons|s|sec|min|h|hr|hrs|seconds|minutes|hours|days|weeks|months|years|mph|km/h|m/s|°C|°F|degrees"
    "|KB|MB|GB|TB|%|percent|cents|dollars|euros|USD|EUR|GBP"
)


def joined_names(text: Column) -> Column:
    """A text in which capitalised words in a row are one word, so that a longer name takes no more room."""
    return F.regexp_replace(text, rf"(?<![\p{{L}}\p{{M}}])({NAME_WORD})[\x20\x09-\x0D]++(?={NAME_WORD})", f"$1{JOINT}")


def template(text: Column) -> Column:
    """A text with placeholders for its numbers, units and names, the rest in lower case; word breaks stay.

    Words all in capitals are no names, so that a text in capitals keeps its wording.
    """
    out = F.regexp_replace(text, r"[0-9]++(?:[.,:/][0-9]++)*+", NUMBER)
    out = F.regexp_replace(out, rf"(?<=0\s)(?i:{UNITS})(?![^\s\p{{Punct}}])", UNIT)
    out = F.regexp_replace(out, rf"(?<![\p{{L}}\p{{M}}]){NAME_WORD}(?:{JOINT}{NAME_WORD})*+", NAME)
    return F.regexp_replace(F.lower(out), r"(?<=[\p{L}\p{N}>])[,.;:!?)\"']++(?=\s|$)", "")


def _words(text: Column) -> Column:
    return F.split(F.regexp_replace(text, r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$", ""), r"[\x20\x09-\x0D]+")


def _windows(words: Column, lengths: tuple[int, ...] = (WINDOW,)) -> Column:
    """Hash of each run of eight words, or of each run of the first length, then of the next, and so on."""
    def windows(hashes: Column, length: int) -> Column:
        last = F.size(hashes) - length + 1
        found = F.transform(F.sequence(F.lit(1), F.greatest(last, F.lit(1))), lambda i: F.xxhash64(F.slice(hashes, i, length)))
        return F.when(last > 0, found).otherwise(F.array().cast("array<bigint>"))

    return let(F.transform(words, lambda w: F.xxhash64(w)), lambda hashes: F.concat(*[windows(hashes, n) for n in lengths]))


def _is_slot(word: Column) -> Column:
    return word.isin(NUMBER, NAME, UNIT)


def _small(df: DataFrame) -> DataFrame:
    """`df`, sent to every task if its rows take 64 MB at most when written out, and shuffled otherwise."""
    size = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))).cast("bigint"))).first()[0] or 0
    return F.broadcast(df) if size <= BROADCAST_BYTES else df


def _plain_words(text: Column) -> Column:
    """Words of a text in lower case, without the punctuation around them."""
    return _words(F.regexp_replace(F.lower(text), r"(?<![^\s])[\"'(\[]++|(?<=[\p{L}\p{N}])[,.;:!?)\]\"']++(?=\s|$)", ""))


def _longest_run(places: Column) -> Column:
    """Length of the longest run of consecutive numbers in a sorted array."""
    def add(done: Column, at: Column) -> Column:
        length = F.when(at == done["last"] + 1, done["length"] + 1).otherwise(1)
        return F.struct(at.alias("last"), length.alias("length"), F.greatest(done["best"], length).alias("best"))

    start = F.struct(F.lit(-2).alias("last"), F.lit(0).alias("length"), F.lit(0).alias("best"))
    return F.aggregate(places, start, add, lambda done: done["best"])


def _verbatim(docs: DataFrame, benchmark: DataFrame, row: str) -> DataFrame:
    """Items of which a document holds half the words or a long excerpt word for word: row, doc_id, item_id, coverage, consistency.

    The window of an item under eight words is the whole item.
    Consistency is NULL for a part of an item, as the rest may have other values.
    """
    items = benchmark.select("item_id", _plain_words(F.col("text")).alias("words")).where("words[0] <> ''")
    whole = F.array(F.xxhash64(F.transform("words", lambda w: F.xxhash64(w))))
    items = items.select(
        "item_id", F.size("words").alias("size"), F.xxhash64("item_id", "words").alias("item"),
        F.when(F.size("words") < WINDOW, whole).otherwise(_windows(F.col("words"))).alias("windows"),
    )
    items = stored(items.dropDuplicates(["item"]), "benchmark-texts")
    short = [r[0] for r in items.where(F.col("size") < WINDOW).select("size").distinct().collect()]
    item_windows = items.select("item", F.posexplode("windows").alias("item_at", "window"))
    windows = docs.select(F.col(row).alias("row"), "doc_id", F.posexplode(_windows(_plain_words(F.col("text")), (WINDOW, *sorted(short)))).alias("at", "window"))
    runs = windows.join(_small(item_windows), "window").groupBy("row", "doc_id", "item", (F.col("at") - F.col("item_at")).alias("shift")).agg(
        F.sort_array(F.collect_list("item_at")).alias("places")
    )
    found = runs.groupBy("row", "doc_id", "item").agg(
        F.max(_longest_run(F.col("places")) + WINDOW - 1).alias("longest"), F.array_distinct(F.flatten(F.collect_list("places"))).alias("places")
    )
    covered = F.array_distinct(F.flatten(F.transform("places", lambda at: F.sequence(at, at + WINDOW - 1))))
    found = found.join(_small(items.select("item", "item_id", "size")), "item").withColumn("coverage", F.least(F.size(covered) / F.col("size"), F.lit(1.0)))
    return found.where((F.col("coverage") >= COVERAGE) | (F.col("longest") >= EXCERPT)).select(
        "row", "doc_id", "item_id", "coverage", F.when(F.col("coverage") == 1, 1.0).alias("consistency")
    )


def _copies(runs: Column) -> Column:
    """Sets of runs that may be one copy of an item: each run, runs that go on in the item as in the document, and all runs.

    `runs` is an array of (at, first, last, shift) by place in the document. A run that starts no later in
    the item than the one before it begins another copy.
    """
    def add(done: Column, run: Column) -> Column:
        goes_on = run["first"] > F.element_at(done["copy"], -1)["first"]
        return F.struct(
            F.when(goes_on, done["copies"]).otherwise(F.concat(done["copies"], F.array(done["copy"]))).alias("copies"),
            F.when(goes_on, F.concat(done["copy"], F.array(run))).otherwise(F.array(run)).alias("copy"),
        )

    kind = "array<struct<at:int,first:int,last:int,shift:int>>"
    start = F.struct(F.array().cast(f"array<{kind}>").alias("copies"), F.slice(runs, 1, 1).cast(kind).alias("copy"))
    chains = F.aggregate(F.slice(runs, 2, 1 << 30), start, add, lambda done: F.concat(done["copies"], F.array(done["copy"])))
    every = F.array_sort(F.transform(runs, lambda r: F.struct(r["first"].alias("first"), r["last"].alias("last"), r["shift"].alias("shift"))))
    plain = F.transform(chains, lambda c: F.transform(c, lambda r: F.struct(r["first"].alias("first"), r["last"].alias("last"), r["shift"].alias("shift"))))
    return F.array_distinct(F.concat(F.transform(every, lambda r: F.array(r)), plain, F.array(every)))


def leaks(docs: DataFrame, benchmark: DataFrame, row: str = "row_number") -> DataFrame:
    """Benchmark items (item_id, text) found in `docs` (doc_id, text and the row number column `row`).

    Returns one row per document row and item: the row number, doc_id, item_id, coverage (share of the
    item's words that lie in matching windows, wherever they stand in the document) and consistency
    (different slot values of the item, over different pairs of old and new value; 1 for a verbatim copy or excerpt).
    Coverage is at least 0.5 and consistency at least 0.8, but an excerpt of 13 words in a row counts
    whatever its share of the item.

    Items shorter than eight words, and windows with fewer than four words outside slots, cannot be told
    from chance with other values in them, and are found word for word only. An item under eight words must
    stand in the document as a whole. NULL and empty texts match nothing. Items are also looked for in lower case, which
    finds copies that lost their capitals or are all in capitals. Repeated rows and items are reported each.
    Other columns are ignored, and an empty table on either side gives an empty result.
    """
    spelled = benchmark.select("item_id", F.explode(F.array_distinct(F.array("text", F.lower("text")))).alias("text"))
    spelled = spelled.withColumn("text", joined_names(F.col("text")))
    items = spelled.select("item_id", _words(F.col("text")).alias("item_words"), _words(template(F.col("text"))).alias("item_template"))
    items = stored(items.where(F.size("item_words") >= WINDOW).withColumn("item", F.xxhash64("item_id", "item_words")), "benchmark-templates")

    def specific(i: Column) -> Column:
        return F.size(F.filter(F.slice("item_template", i + 1, WINDOW), lambda w: ~_is_slot(w))) >= LEAST_LITERAL

    item_windows = stored(
        items.dropDuplicates(["item"]).select("item", F.posexplode(F.transform(_windows(F.col("item_template")), lambda h, i: F.when(specific(i), h)))).where(
            "col is not null"
        ).select("item", F.col("pos").alias("item_at"), F.col("col").alias("window")),
        "benchmark-windows",
    )
    windows = docs.select(F.col(row).alias("row"), F.posexplode(_windows(_words(template(joined_names(F.col("text")))))).alias("at", "window"))
    runs = windows.join(_small(item_windows), "window").groupBy("row", "item", (F.col("at") - F.col("item_at")).alias("shift")).agg(
        F.min("item_at").alias("first"), F.max("item_at").alias("last")
    )
    run = F.struct((F.col("first") + F.col("shift")).alias("at"), "first", "last", "shift")
    hits = runs.groupBy("row", "item").agg(F.array_sort(F.collect_list(run)).alias("runs")).select("row", "item", F.explode(_copies(F.col("runs"))).alias("runs"))
    # Runs that could not cover enough of the item even if all their words were equal need no look at the text.
    reach = F.aggregate("runs", F.lit(0), lambda n, r: n + r["last"] - r["first"] + WINDOW)
    sizes = items.select("item", F.size("item_words").alias("size")).dropDuplicates(["item"])
    hits = stored(hits.join(_small(sizes), "item").where(reach >= COVERAGE * F.col("size")), "benchmark-hits")
    texts = docs.select(F.col(row).alias("row"), "doc_id", "text").join(_small(hits.select("row").distinct()), "row")
    texts = texts.withColumn("text", joined_names(F.col("text")))
    texts = texts.select("row", "doc_id", _words(F.col("text")).alias("words"), _words(template(F.col("text"))).alias("template"))
    pairs = hits.join(texts, "row").join(_small(items), "item")

    def places(run: Column, span: Column, wanted) -> Column:
        return F.transform(F.filter(span, wanted), lambda i: F.struct(i.alias("at"), run["shift"].alias("shift")))

    aligned = F.flatten(F.transform("runs", lambda r: places(
        r, F.sequence(r["first"], r["last"] + WINDOW - 1), lambda i: F.get("item_template", i) == F.get("template", i + r["shift"])
    )))
    # Names of an item in lower case are not marked, so there the document's names show which words to compare.
    # Each run speaks for the words up to the next one.
    unmarked, everywhere = ~F.array_contains("item_template", NAME), F.sequence(F.lit(0), F.col("size") - 1)
    renamed = F.flatten(F.transform("runs", lambda r, k: places(r, everywhere, lambda i: (
        ((k == 0) | (i >= r["first"])) & (i < F.coalesce(F.get("runs", k + 1)["first"], F.col("size"))) & (F.get("template", i + r["shift"]) == NAME)
    ))))
    slots = F.concat(
        F.filter("aligned", lambda p: _is_slot(F.get("item_template", p["at"]))),
        F.when(unmarked, renamed).otherwise(F.array().cast("array<struct<at:int,shift:int>>")),
    )
    values = F.array_distinct(F.transform(slots, lambda p: F.struct(
        F.get("item_words", p["at"]).alias("old"), F.get("words", p["at"] + p["shift"]).alias("new"), p["at"].isin(0, F.col("size") - 1).alias("edge")
    )))
    # A name at either end of an item may have grown together with a word beside the copy, and then tells nothing.
    values = F.filter(values, lambda v: ~(v["edge"] & F.contains(v["new"], F.lit(JOINT)) & (v["old"] != v["new"])))
    values = F.array_distinct(F.transform(values, lambda v: F.struct(v["old"].alias("old"), v["new"].alias("new"))))
    covered = F.size(F.array_distinct(F.transform("aligned", lambda p: p["at"])))
    found = pairs.withColumn("aligned", aligned).withColumn("values", values).select(
        "row", "doc_id", "item_id", (covered / F.col("size")).alias("coverage"),
        F.when(F.size("values") > 0, F.size(F.array_distinct(F.transform("values", lambda v: v["old"]))) / F.size("values")).otherwise(1.0).alias("consistency"),
    ).where((F.col("coverage") >= COVERAGE) & (F.col("consistency") >= CONSISTENCY))
    found = found.union(_verbatim(docs, benchmark, row))
    return found.groupBy(F.col("row").alias(row), "doc_id", "item_id").agg(F.max("coverage").alias("coverage"), F.coalesce(F.max("consistency"), F.lit(1.0)).alias("consistency"))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no benchmark item is found; columns stay as they are."""
    row = unused_name(docs, "row_number")
    numbered = with_row_numbers(docs, row)
    found = stored(leaks(numbered, benchmark, row).select(row).distinct(), "contaminated-rows")
    return numbered.join(_small(found), row, "left_anti").select(*[f"`{c}`" for c in docs.columns])
