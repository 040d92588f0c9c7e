"""Find personal data in texts, and the words that would still give it away.

E-mail addresses, IP addresses, payment cards and phone numbers are found by pattern. Removing them is
not always enough: a name that hardly occurs except beside one address reveals that address. Counts
over the whole corpus show how much a term in the same text says about a protected value:

    disclosure = pointwise mutual information of term and value / information of the value

It is 1 where the term occurs only beside the value, and near 0 where both are independent. Terms at or
above the upper threshold are removed, those at or above the lower one are replaced by their class, in
every text that has them.
Everything here is a DataFrame expression; no Python runs in tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.expressions import cut, gathered, let, pieces
from fleetlens.llm.rows import stored

KINDS = ["email", "ip", "card", "phone", "term"]
REMOVE, GENERALISE = 0.9, 0.75
LEAST_CONTEXTS = 3
REACH = 80
LETTERS = r"[\p{L}\p{N}]"
TERM = LETTERS + "{3,}"
# Possessive quantifiers and look-behinds give the same matches as the plain patterns, in linear time.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){11,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
IP_VALUE = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(?:\.|$)){4}$"
SPAN = "struct<start:int,kind:int,end:int,value:string>"
HIDDEN = "struct<start:int,kind:int,end:int,disclosure:double>"
BROADCAST_TERMS = 500_000


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(IP_VALUE)
    if kind == "card":
        return F.length(_digits(value)).between(12, 19) & F.call_function("luhn_check", _digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    return F.lit(True)


def located(text: Column, pattern: str, kind: str) -> Column:
    """Valid matches of a pattern as an array of SPAN, in text order; positions count code points.

    The text between matches and the matches themselves, taken in turn, give each position.
    """
    parts = F.arrays_zip(
        F.split(text, pattern, -1).alias("between"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found")
    )

    def step(at: Column, part: Column) -> Column:
        start = at + F.length(part["between"])
        end = start + F.coalesce(F.length(part["found"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"), part["found"].alias("value"))
        keep = part["found"].isNotNull() & _valid(kind, part["found"])
        return F.struct(end.alias("at"), F.when(keep, F.array(span)).otherwise(F.array().cast(f"array<{SPAN}>")).alias("out"))

    return gathered(parts, SPAN, step)


def base_spans(text: Column) -> Column:
    """All values found by pattern in a text, by start and kind; NULL has none."""
    none = F.array().cast(f"array<{SPAN}>")
    hints = {"email": "@", "ip": ".", "phone": "+"}
    found = [
        F.when(F.contains(text, F.lit(hints[kind])), located(text, pattern, kind)).otherwise(none)
        if kind in hints else F.coalesce(located(text, pattern, kind), none)
        for kind, pattern in PATTERNS.items()
    ]
    return F.array_sort(F.concat(*found))


def _texts_between(text: Column, spans: Column) -> Column:
    """The text before the first span, between each span and the next, and after the last one."""

    def between(parts: Column, spans: Column, i: Column) -> Column:
        start = F.when(i > 0, F.get(spans, i - 1)["end"]).otherwise(0)
        return cut(parts, start, F.coalesce(F.get(spans, i)["start"], F.length(text)))

    return let(F.struct(pieces(text).alias("parts"), spans.alias("spans")), lambda t: F.transform(
        F.sequence(F.lit(0), F.size(t["spans"])), lambda i: between(t["parts"], t["spans"], i)
    ))


def found_values(docs: DataFrame, row: str = "row_number") -> DataFrame:
    """Row number, doc_id, `spans` (the pattern matches of each text) and `between`, the text around them. Stored.

    `between` is NULL for a text without matches.
    """
    found = docs.select(F.col(row).alias("row"), "doc_id", let(base_spans(F.col("text")), lambda spans: F.struct(
        spans.alias("spans"), F.when(F.size(spans) > 0, _texts_between(F.col("text"), spans)).alias("between")
    )).alias("found"))
    return stored(found.select("row", "doc_id", "found.*"), "personal-data")


def _terms(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(text, F.lit(TERM), F.lit(0)))


def revealing_terms(docs: DataFrame, values: DataFrame) -> DataFrame:
    """Terms that give away a value: term and disclosure, the highest over all values. Stored.

    `values` comes from `found_values(docs)`. Every term of a text is judged with the nearest value before
    it and the nearest one after it, however far away they are. A term counts only with 3 different
    surroundings of the value, so that copies of one text are not taken as proof.
    """
    value = F.when(F.col("s.kind") == 0, F.lower("s.value")).when(F.col("s.kind") == 1, F.col("s.value")).otherwise(_digits(F.col("s.value")))
    mentions = values.where("between IS NOT NULL").select("row", "between", F.posexplode("spans").alias("i", "s")).select(
        "row", F.concat_ws(":", "s.kind", value).alias("value"), F.get("between", F.col("i")).alias("before"), F.get("between", F.col("i") + 1).alias("after")
    ).withColumn("context", F.xxhash64(F.right("before", F.lit(REACH)), F.left("after", F.lit(REACH))))
    of_value = mentions.groupBy("value", "row").agg(F.min("context").alias("context")).groupBy("value").agg(
        F.count("*").alias("with_value"), F.countDistinct("context").alias("contexts")
    ).where(F.col("contexts") >= LEAST_CONTEXTS).drop("contexts")
    of_value = stored(of_value, "protected-values")
    near = mentions.join(of_value.select("value"), "value").select(
        "row", "value", "context", F.explode(F.array_union(_terms(F.col("before")), _terms(F.col("after")))).alias("term")
    )
    joint = near.groupBy("value", "term", "row").agg(F.min("context").alias("context")).groupBy("value", "term").agg(
        F.count("*").alias("together"), F.countDistinct("context").alias("contexts")
    ).where(F.col("contexts") >= LEAST_CONTEXTS)
    rows = docs.count()
    of_term = docs.select(F.explode(_terms(F.col("text"))).alias("term")).groupBy("term").agg(F.count("*").alias("with_term"))
    information = F.log2(F.lit(float(rows)) / F.col("with_value"))
    shared = F.log2(F.col("together") * F.lit(float(rows)) / (F.col("with_value") * F.col("with_term")))
    strong = joint.join(of_value, "value").join(of_term, "term").select(
        "term", F.when(information > 0, shared / information).otherwise(0.0).alias("disclosure")
    ).where(F.col("disclosure") >= GENERALISE)
    return stored(strong.groupBy("term").agg(F.max("disclosure").alias("disclosure")), "revealing-terms")


def _places(text: Column, term: Column, disclosure: Column) -> Column:
    """Every occurrence of a term in a text, as an array of HIDDEN."""
    # Terms are letters and digits only, so they can stand in a pattern as they are.
    pattern = F.concat(F.lit(f"(?<!{LETTERS})"), term, F.lit(f"(?!{LETTERS})"))
    lengths = F.transform(F.split(text, pattern, F.lit(-1)), F.length)

    def step(at: Column, part: Column) -> Column:
        start = at + part["length"]
        end = start + F.length(term)
        span = F.struct(start.alias("start"), F.lit(KINDS.index("term")).alias("kind"), end.alias("end"), disclosure.alias("disclosure"))
        return F.struct(end.alias("at"), F.array(span).alias("out"))

    # What follows the last occurrence is no place.
    return let(lengths, lambda all: gathered(F.transform(F.slice(all, 1, F.size(all) - 1), lambda n: F.struct(n.alias("length"))), HIDDEN, step))


def _term_spans(docs: DataFrame, strong: DataFrame, row: str) -> DataFrame:
    """Row number and `terms`, the places of the terms in `strong` in each text that has any.

    The terms are sent to the texts, at most about BROADCAST_TERMS at a time, so that no text is moved.
    """
    rounds = -(-strong.count() // BROADCAST_TERMS) or 1
    words = docs.select(F.col(row).alias("row"), "text", F.explode(_terms(F.col("text"))).alias("term"))
    found = [
        words.join(F.broadcast(strong.where(F.pmod(F.xxhash64("term"), F.lit(rounds)) == i)), "term")
        .select("row", _places(F.col("text"), F.col("term"), F.col("disclosure")).alias("places"))
        for i in range(rounds)
    ]
    return reduce(DataFrame.union, found).groupBy("row").agg(F.flatten(F.collect_list("places")).alias("terms"))


def _with_terms(base: Column, terms: Column) -> Column:
    """All spans by start and kind, without terms that overlap a value."""

    def in_order(spans: Column) -> Column:
        def step(at: Column, item: Column) -> Column:
            span, is_term = item["span"], item["span"]["kind"] == KINDS.index("term")
            drop = is_term & ((span["start"] < at) | F.coalesce(item["next"] < span["end"], F.lit(False)))
            return F.struct(
                F.when(is_term, at).otherwise(F.greatest(at, span["end"])).alias("at"),
                F.when(drop, F.array().cast(f"array<{HIDDEN}>")).otherwise(F.array(span)).alias("out"),
            )

        return gathered(F.transform(spans, lambda s, i: F.struct(s.alias("span"), F.get(spans, i + 1)["start"].alias("next"))), HIDDEN, step)

    return F.when(terms.isNull(), base).otherwise(let(F.array_sort(F.concat(base, terms)), in_order))


def personal_data(docs: DataFrame, row: str = "row_number") -> DataFrame:
    """Everything to hide in each text of `docs` (doc_id, text and the row number column `row`).

    Returns the row number, doc_id and `spans`, an array of (start, kind, end, disclosure) by start and
    kind; kind is a position in KINDS, and disclosure is NULL but for terms. A revealing term is a span
    wherever it occurs, also in texts without the value that it reveals. A NULL or empty text has no
    spans. Repeated rows each get their spans. Other columns are ignored, and an empty table gives an
    empty result.
    """
    values = found_values(docs, row)
    terms = _term_spans(docs, revealing_terms(docs, values), row)
    base = F.transform("spans", lambda s: F.struct(
        s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"), F.lit(None).cast("double").alias("disclosure")
    ))
    return values.drop("between").join(terms, "row", "left").select(F.col("row").alias(row), "doc_id", _with_terms(base, F.col("terms")).alias("spans"))


def sanitised(text: Column, spans: Column) -> Column:
    """A text without its personal data: values become their kind, terms their class or nothing.

    Of overlapping spans the first one counts, and the text of the others goes with it.
    """

    def hidden(parts: Column) -> Column:
        def step(at: Column, span: Column) -> Column:
            word = cut(parts, span["start"], span["end"])
            label = F.when(span["kind"] < 4, F.concat(F.lit("["), F.element_at(F.array(*map(F.lit, KINDS)), span["kind"] + 1), F.lit("]")))
            label = label.when(span["disclosure"] >= REMOVE, "").when(word.rlike("[0-9]"), "[number]").when(word.rlike(r"^\p{Lu}"), "[name]").otherwise("[word]")
            out = F.when(span["start"] >= at, F.array(cut(parts, at, span["start"]), label)).otherwise(F.array().cast("array<string>"))
            return F.struct(F.greatest(at, span["end"]).alias("at"), out.alias("out"))

        last = F.coalesce(F.array_max(F.transform(spans, lambda s: s["end"])), F.lit(0))
        return F.concat(F.array_join(gathered(spans, "string", step), ""), F.substring(text, last + 1, 1 << 30))

    return let(pieces(text), hidden)
