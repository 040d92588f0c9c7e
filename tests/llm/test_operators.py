"""Corpus operators against brute force, exact round trips and held-out labels, on small made-up rows."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlens.llm import (
    decontamination, html_text, mixing, ngram_join, pii, quality_rules, queries, resampling, sharding, toxicity, warc,
)
from fleetlens.llm.queries import vocabulary_path
from fleetlens.llm.rows import _is_whole_table, connected_components, with_row_numbers
from fleetlens.session import run_folder

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, row_number int"
VOCAB = [f"w{a}{b}" for a in "bcdfghklmnprst" for b in "aeiou"]


def make_docs(spark, texts, sources=None):
    rows = [(i if i != 3 else None, t, "en", sources[i] if sources else "a", len(t or ""), 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def prose(rng, n):
    return " ".join(rng.choice(VOCAB) for _ in range(n))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """NULL, empty, blank, very long and repeated texts, with a column named like an internal one."""
    rng = random.Random(1)
    texts = [None, "", " \n\t ", "one", prose(rng, 60_000), prose(rng, 80), "\n".join(["same line here"] * 30)]
    return make_docs(spark, texts + texts)


def test_all_operators_define_odd_and_empty_rows(spark, odd_docs, tmp_path):
    bench = spark.createDataFrame([(1, None), (2, ""), (3, "a b c d e f g h i j")], "item_id int, text string")
    for docs in (odd_docs, odd_docs.limit(0)):
        n = docs.count()
        plain = docs.drop("row_number")
        numbered = with_row_numbers(plain)
        assert sorted(r[0] for r in numbered.select("row_number").collect()) == list(range(n))
        assert pii.personal_data(numbered).count() == n
        assert ngram_join.near_duplicates(numbered).count() == n
        assert mixing.mixed(numbered).count() == n
        assert decontamination.leaks(numbered, bench).count() == 0
        assert quality_rules.judged(docs, vocabulary_path()).count() == n
        assert toxicity.scored(docs, toxicity.Index([], [], [])).count() == n
        assert resampling.resampled(docs.withColumn("good", F.lit(None).cast("boolean")), "good").count() == n
        assert sharding.sharded(docs, 3).count() == n
        for stage in (
            lambda d: quality_rules.without_low_quality(d, vocabulary_path()), ngram_join.without_near_duplicates,
            lambda d: decontamination.without_leaks(d, bench), mixing.mix_documents,
        ):
            assert stage(docs).columns == docs.columns
            stage(docs).collect()


def test_rows_of_filtered_and_repeated_tables_get_numbers_of_their_own(spark):
    path = run_folder(spark, "numbers-test")
    spark.range(20).repartition(2).write.parquet(path)
    table = spark.read.parquet(path)
    assert _is_whole_table(table) and not _is_whole_table(table.where("id % 3 = 0"))
    for df in (table, table.where("id % 3 = 0"), table.select("id", F.explode(F.array(F.lit(1), F.lit(2))))):
        assert sorted(r["row_number"] for r in with_row_numbers(df).collect()) == list(range(df.count()))


def test_word_statistics_match_plain_python(spark):
    rng = random.Random(2)
    texts = ["", "é# a\n é# a\né# a\n\n \n", "a b c a b c a b", None] + [
        "".join(rng.choice(["ab", "é", "漢", " ", "\n", "#", " ", "<"]) for _ in range(rng.randrange(400))) for _ in range(60)
    ]
    rows = quality_rules.judged(make_docs(spark, texts), vocabulary_path()).select("text", "quality.*").collect()
    for r in rows:
        text = r["text"] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        grams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        covered = {i + k for i, g in enumerate(grams) if grams.count(g) > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == want


PLAIN = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"), ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    ("card", r"[0-9]([\x20-]?[0-9])+"), ("phone", r"\+[0-9][\x20().0-9-]+[0-9]"),
]


def luhn(digits):
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
    return sum(x - 9 * (x > 9) for x in doubled) % 10 == 0


def plain_spans(text):
    out = []
    for k, (kind, pattern) in enumerate(PLAIN):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            good = {"email": True, "ip": all(int(p) < 256 for p in m[0].split(".") if kind == "ip"),
                    "card": 12 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}
            if good[kind]:
                out.append((m.start(), k, m.end()))
    return sorted(out)


def test_columns_named_like_results_are_replaced(spark):
    docs = make_docs(spark, ["one two", None]).withColumn("quality", F.lit("old")).withColumn("Toxicity", F.lit("old"))
    judged = quality_rules.judged(docs, vocabulary_path())
    assert [c for c in judged.columns if c == "quality"] == ["quality"] and not judged.where("quality.kept").count()
    assert quality_rules.without_low_quality(docs, vocabulary_path()).columns == docs.columns
    scored = toxicity.scored(docs, toxicity.Index([], [], []))
    assert len(scored.columns) == len(docs.columns) and scored.where("toxicity.score = 0").count() == 2


def test_patterns_match_the_plain_ones(spark):
    # Made-up addresses and numbers, glued together at random.
    rng = random.Random(3)
    parts = ["a@b.co", "@", ".", "x_y", "+1 (555) 010-9999", "4111 1111 1111 1111", "4111111111111111", "10.0.0.255", "1.2.3.4.5", "é", " ", "-", "300.1.1.1", "7"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(1, 12))) for _ in range(300)]
    rows = pii.personal_data(with_row_numbers(make_docs(spark, texts).drop("row_number"))).collect()
    found = {r["row_number"]: [(s["start"], s["kind"], s["end"]) for s in r["spans"] if s["kind"] < 4] for r in rows}
    texts = {r["row_number"]: r["text"] for r in with_row_numbers(make_docs(spark, texts).drop("row_number")).collect()}
    assert found == {i: plain_spans(t) for i, t in texts.items()}


def test_words_that_only_occur_beside_a_value_are_hidden(spark):
    # A made-up person and address; the surroundings differ, the surname never stands elsewhere.
    rng = random.Random(4)
    texts = [f"{prose(rng, 12)} Quillfeather the writer anna@example.org {prose(rng, 12)}" for _ in range(6)]
    texts += [f"{prose(rng, 30)} the writer" for _ in range(200)]
    docs = with_row_numbers(make_docs(spark, texts).drop("row_number"))
    clean = docs.join(pii.personal_data(docs).select("row_number", "spans"), "row_number").select(pii.sanitised(F.col("text"), F.col("spans"))).collect()
    assert not any("Quillfeather" in r[0] or "anna@" in r[0] for r in clean)
    assert sum("the writer" in r[0] for r in clean) == 206 and sum("[email]" in r[0] for r in clean) == 6


def test_a_revealing_word_at_the_start_of_a_text_is_hidden(spark):
    # A made-up person and address.
    rng = random.Random(10)
    texts = [f"Quillfeather <anna@example.org> {prose(rng, 12)}" for _ in range(6)] + [prose(rng, 30) for _ in range(200)]
    docs = with_row_numbers(make_docs(spark, texts).drop("row_number"))
    clean = docs.join(pii.personal_data(docs).select("row_number", "spans"), "row_number").select(pii.sanitised(F.col("text"), F.col("spans"))).collect()
    assert sum("[email]" in r[0] for r in clean) == 6 and not any("Quillfeather" in r[0] for r in clean)


def test_a_revealing_name_is_hidden_wherever_it_occurs(spark):
    # A made-up person and address. The name also stands far from the address, and in a text without it.
    rng = random.Random(12)
    texts = [f"{prose(rng, 12)} Quillfeather anna@example.org {prose(rng, 60)} then Quillfeather left" for _ in range(6)]
    texts += [f"{prose(rng, 20)} Quillfeather"] + [prose(rng, 30) for _ in range(400)]
    texts += [f"{prose(rng, 40)} Brambleworth {prose(rng, 40)} tom@example.org" for _ in range(4)]
    docs = with_row_numbers(make_docs(spark, texts).drop("row_number"))
    clean = docs.join(pii.personal_data(docs).select("row_number", "spans"), "row_number").select(pii.sanitised(F.col("text"), F.col("spans"))).collect()
    assert len(clean) == len(texts) and sum("[email]" in r[0] for r in clean) == 10
    assert not any("Quillfeather" in r[0] or "Brambleworth" in r[0] for r in clean)


def test_time_grows_with_the_length_of_a_text(spark):
    # Made-up addresses, 50,000 in one text; the square of that would take hours.
    text = " ".join(f"é{i} u{i}@example.org" for i in range(50_000))
    docs = with_row_numbers(make_docs(spark, [text, "short"]).drop("row_number"))
    found = docs.join(pii.personal_data(docs).select("row_number", "spans"), "row_number")
    row = found.where("length(text) > 9").select(F.size("spans"), pii.sanitised(F.col("text"), F.col("spans"))).first()
    assert row[0] == 50_000 and row[1] == " ".join(f"é{i} [email]" for i in range(50_000))


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(5)
    texts = ["a b", "a b", "a c", None, ""]
    for _ in range(12):
        words = prose(rng, 120).split()
        for _ in range(rng.randrange(1, 9)):
            copy = list(words)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    docs = with_row_numbers(make_docs(spark, texts).drop("row_number"))
    rows = {r["row_number"]: r for r in ngram_join.near_duplicates(docs).collect()}
    sets = {}
    for r in docs.collect():
        w = (r["text"] or "").split()
        sets[r["row_number"]] = {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, bool(w)))}
    near = {i: {j for j in sets if j != i and sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])} for i in sets}
    assert {i: r["n_links"] for i, r in rows.items()} == {i: len(n) for i, n in near.items()}
    for i, others in near.items():
        assert all(rows[j]["first_row"] == rows[i]["first_row"] for j in others)
    first = {i: min(others | {i}) for i, others in near.items()}
    while (lower := {i: first[first[i]] for i in first} | {i: min(first[j] for j in near[i] | {i}) for i in first}) != first:
        first = lower
    assert {i: r["first_row"] for i, r in rows.items()} == first


def test_large_clusters_are_compared_in_blocks(spark, monkeypatch):
    rng = random.Random(6)
    base = prose(rng, 100).split()
    texts = [" ".join([*base[:k], "x", *base[k + 1 :]]) for k in range(100)]
    docs = with_row_numbers(make_docs(spark, texts).drop("row_number"))
    whole = {r["row_number"]: r["n_links"] for r in ngram_join.near_duplicates(docs).collect()}
    monkeypatch.setattr(ngram_join, "BLOCK_TEXTS", 16)
    assert {r["row_number"]: r["n_links"] for r in ngram_join.near_duplicates(docs).collect()} == whole
    assert min(whole.values()) > 50


def test_components_follow_long_paths(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (5, 5)], "a bigint, b bigint")
    found = dict(connected_components(edges).collect())
    assert found == {i: 0 for i in range(61)} | {100: 100, 101: 100}


def test_reworded_questions_are_found_and_chance_matches_are_not(spark):
    question = "Tom buys 12 apples at the market near the old station and gives 5 of them to Maria before he walks back to the house of Tom"
    again = question.replace("Tom", "Peter").replace("Maria", "Ines").replace("12", "31").replace("5", "9")
    mixed_up = "Ada buys 12 apples at the market near the old station and gives 5 of them to Ben before he walks back to the house of Cyd"
    texts = ["so " + question + " yes", "Intro. " + again, "SHOUT! " + again.upper(), "quiet " + question.lower(), mixed_up, "the market near the old station", question[:40]]
    docs = with_row_numbers(make_docs(spark, texts).drop("row_number"))
    bench = spark.createDataFrame([(7, question, "x")], "item_id int, text string, row string")
    found = decontamination.leaks(docs, bench).collect()
    texts = {r["row_number"]: r["text"] for r in docs.collect()}
    assert {texts[r["row_number"]][:5] for r in found if r["consistency"] == 1.0} == {"so To", "Intro", "SHOUT", "quiet"}
    assert all(r["item_id"] == 7 for r in found)


def test_copies_with_added_words_longer_names_and_excerpts_are_found(spark):
    words = ("Tom buys twelve ripe apples at the market near the old station and gives five of them to Maria before "
             "he walks back with Tom junior to his small quiet house outside").split()
    longer = " ".join(words).replace("Tom", "Mary Ann").replace("Maria", "Jo")
    texts = [
        "added " + " ".join([*words[:10], "really", *words[10:20], "slowly", *words[20:]]), "longer. " + longer,
        "twice. " + longer + " and then. " + longer.replace("Mary Ann", "Lee"), "excerpt " + " ".join(words[3:17]), "phrase " + " ".join(words[3:12]),
    ]
    docs = with_row_numbers(make_docs(spark, texts).drop("row_number"))
    # The long item has the same words in it, of which the excerpt is a small part.
    rng = random.Random(9)
    bench = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(words[3:17]) + " " + prose(rng, 60))], "item_id int, text string")
    texts = {r["row_number"]: r["text"].split()[0].strip(".") for r in docs.collect()}
    found = {(texts[r["row_number"]], r["item_id"]): r for r in decontamination.leaks(docs, bench).collect()}
    assert {t for t, item in found if item == 1} == {"added", "longer", "twice", "excerpt"}
    assert found["added", 1]["coverage"] == 1.0 and ("excerpt", 2) in found and ("phrase", 2) not in found


def test_short_items_and_items_of_names_and_numbers_are_found_word_for_word(spark):
    listed = "Ann Lee 12 Bob Ray 15 Cyd Fox 19 and Dan Orr 23 Eve Poe 31"
    texts = ["short: (Who painted the old bridge?) yes", "listed " + listed, "other Who painted the new bridge?", "values " + listed.replace("Bob", "Tim").replace("Dan", "Jim").replace("19", "20")]
    docs = with_row_numbers(make_docs(spark, texts).drop("row_number"))
    bench = spark.createDataFrame([(1, "Who painted the old bridge?"), (2, listed), (3, " ")], "item_id int, text string")
    texts = {r["row_number"]: r["text"].split()[0] for r in docs.collect()}
    found = {(texts[r["row_number"]], r["item_id"], r["coverage"]) for r in decontamination.leaks(docs, bench).collect()}
    assert found == {("short:", 1, 1.0), ("listed", 2, 1.0)}


def test_archives_round_trip(spark):
    long = "<p>é WARC/1.1\r\n\r\nWARC-Type: response\r\n\r\n</p>" * 5
    pages = spark.createDataFrame([(5, "http://a.b/c?d#e", long), (2, None, long), (None, "x", long), (9, "http://a.b", "short"), (8, "http://a.b", "short"), (1, "u", None)],
                                  "page_id bigint, url string, html string")
    path = run_folder(spark, "warc-test")
    warc.write_archives(pages, path)
    rows = warc.captures(warc.read_records(spark, path)).collect()
    assert len(rows) == 6 and all(r["request"] and r["metadata"] for r in rows)
    full = [r["response"] for r in rows if r["response"]["type"] == "response"]
    assert sorted(bytes(r["block"]).split(b"\r\n\r\n", 1)[1].decode() for r in full) == sorted([long, "short", "short", ""])
    others = [r["response"] for r in rows if r["response"]["type"] == "revisit"]
    original = next(r["capture_id"] for r in rows if b"page-id: 2\r" in bytes(r["metadata"]["block"]))
    assert {r["refers_to"] for r in others} == {original} and len(others) == 2
    assert {r["payload_digest"] for r in others} == {hashlib.sha256(long.encode()).hexdigest()}


def test_toxicity_index_is_exact_and_learns_held_out_labels(spark, data_root):
    docs = spark.read.parquet(str(data_root / "sf0.1" / "documents.parquet")).toPandas()
    labels = spark.read.parquet(str(data_root / "sf0.1" / "labels.parquet")).toPandas()
    rows = docs.merge(labels, on="doc_id")
    train, test = rows[rows.doc_id % 5 != 0], rows[rows.doc_id % 5 == 0]
    index = toxicity.Index(train.text.tolist(), train.toxic.tolist(), train.doc_id.tolist())
    predicted = np.array([index.score(t, 15, {})[0] >= 0.5 for t in test.text])
    assert (predicted == test.toxic).mean() > 0.95 and predicted[test.toxic == 1].mean() > 0.7
    dense = np.zeros((len(index.ids), len(index.term)))
    term = np.repeat(np.arange(len(index.term)), np.diff(index.start[:: index.most.shape[1]]))
    dense[index.example, term] = index.weight
    for text in test[test.toxic == 1].text.head(40):
        known, weights = index.vector(toxicity.Counter(toxicity.WORD.findall(text.lower())))
        if len(known):
            cosines = dense[:, known] @ weights
            assert np.allclose(index.nearest(known, weights, 15)[1], np.sort(cosines[cosines > 0])[::-1][:15])


def test_main_text_keeps_the_article_only():
    page = ("<html><head><title>T</title><script>var a='</p>';</script></head><body><nav><a href=/>Home</a></nav><div class=ad>Buy this</div>"
            "<article><h1>Title &amp; more</h1><p>One <b>two</b>\n three<p>Yes.</article><div class=comments><p>I agree with all of it.</p></div><footer>&copy; Us</footer>")
    assert html_text.main_text(page) == "Title & more\nOne two three\nYes."
    assert html_text.main_text(None) == ""


@pytest.mark.parametrize("broadcast_rows", [warc.BROADCAST_ROWS, 0])
def test_captures_of_a_page_table_match_plain_python(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(warc, "BROADCAST_ROWS", broadcast_rows)
    # Made-up pages; many share their html, some of it too short to be referred to.
    rng = random.Random(12)
    bodies = [None, "", "<p>short</p>", *[f"<p>{prose(rng, 40)} é漢</p>" for _ in range(5)]]
    rows = [(i, rng.choice([None, f"http://a.org/{i}"]), rng.choice(bodies)) for i in rng.sample(range(900), 120)]
    base = run_folder(spark, "pages-test")
    spark.createDataFrame(rows, "page_id bigint, url string, html string").repartition(3).write.parquet(f"{base}/pages.parquet")
    first = {}
    for page_id, _, html in sorted(rows, key=lambda r: r[0]):
        first.setdefault(html, page_id)
    want = set()
    for page_id, _, html in rows:
        data = (html or "").encode()
        again = len(data) >= 100 and first[html] != page_id
        want.add((page_id, len(data), hashlib.sha256(data).hexdigest(), "revisit" if again else "response", first[html] if again else None))
    found = [tuple(r) for r in queries.page_captures(spark, base).collect()]
    assert len(found) == len(rows) and set(found) == want


def test_plain_and_unfinished_pages_keep_their_article(spark):
    # Made-up pages: the tags of head and body left out, an article without names around it, bare text.
    first = "The harbour was quiet when the first boats came back, and nobody on the pier asked what had happened."
    second = "By noon the market had filled up again. The fish was sold within an hour."
    menu, end = "<nav><a href=1>Home</a> <a href=2>News</a></nav>", "<footer>&copy; Harbour News</footer>"
    both = f"{first}\n{second}"
    pages = [
        (f"<html><head><title>T</title><style>p {{}}</style><p>{first}</p><p>{second}</p>", both), (f"<p>{first}<p>{second}", both),
        (f"<body><p>{first}</p><p>{second}</p></body>", both), (f"<body><div>{first}</div><div>{second}</div></body>", both),
        (f"<body>{menu}<div><div><p>{first}</p><p>{second}</p></div></div>{end}", both), (f"<body>{menu}<p>{first}</p><p>{second}</p>{end}", both),
        (first, first), (f"<p>{first}</p></body></html> <p>{second}", both), (f"<body>{menu}{end}", ""), ("<div><p", ""), ("", ""), (None, ""),
    ]
    rows = [(k if k else None, None, html, "x") for k, (html, _) in enumerate(pages)]
    table = spark.createDataFrame(rows + rows[:1], "page_id bigint, url string, html string, text string")
    found = html_text.extracted(table).collect()
    assert len(found) == len(rows) + 1
    for r in found:
        assert r["text"] == pages[r["page_id"] or 0][1], pages[r["page_id"] or 0][0]
    assert html_text.extracted(table.limit(0)).count() == 0


def test_messages_give_exact_marginals():
    model = html_text.default_model()
    tree = html_text.Tree("<div class=x><p>One</p><aside>Two <a href=1>three</a></aside></div>")
    n, weights = len(tree.parent), {}
    for mask in range(2 ** (n - 1)):
        label = [0] + [mask >> i & 1 for i in range(n - 1)]
        score = sum(model.own.get(f, (0, 0))[label[i]] for i in range(n) for f in tree.features[i])
        weights[tuple(label)] = np.exp(score + sum(model.edge[label[tree.parent[i]]][label[i]] for i in range(1, n)))
    total = sum(weights.values())
    exact = [sum(w for label, w in weights.items() if label[i]) / total for i in range(n)]
    assert np.allclose(model.marginals(tree), exact, atol=1e-6)


def test_permutation_is_a_bijection_and_shards_are_even(spark):
    for total in (1, 2, 3, 5, 64, 1000):
        assert sorted(sharding.permute(np.arange(total), total, 4)) == list(range(total))
    rows = sharding.sharded(make_docs(spark, ["t"] * 101), 4).select("shard", "slot").collect()
    slots = [sorted(r["slot"] for r in rows if r["shard"] == s) for s in range(4)]
    assert [len(s) for s in slots] == [26, 25, 25, 25] and all(s == list(range(len(s))) for s in slots)


def test_mix_reaches_its_targets(spark):
    rng = random.Random(7)
    sources = [None if i % 10 == 9 else "a" if i % 3 else "b" for i in range(600)]
    docs = with_row_numbers(make_docs(spark, [prose(rng, rng.randrange(1, 30)) for _ in sources], sources).drop("row_number"))
    rows = mixing.mixed(docs).join(docs.select("row_number", "source"), "row_number").collect()
    longest = max(r["size"] for r in rows)
    for s in (None, "a", "b"):
        own = [r for r in rows if r["source"] == s]
        assert 0 <= own[0]["target"] - sum(r["repeats"] * r["size"] for r in own) <= longest + 1
    assert max(r["repeats"] for r in rows) <= 2
    targets = mixing.source_targets([("a", 100), ("b", 100), (None, 1000)], (3, 1, 2), 1.5, 2.0)
    assert targets == {"a": 200, "b": pytest.approx(200), None: pytest.approx(1400)}


def test_resampling_prefers_the_target_and_finds_the_kth_value(spark):
    rng = random.Random(8)
    good = [prose(rng, 60) for _ in range(80)]
    junk = [" ".join(rng.choice("xyzuvq") * 3 for _ in range(60)) for _ in range(40)]
    docs = make_docs(spark, good + junk).withColumn("good", F.when(F.col("n_chars") > 0, F.col("text").startswith("w")))
    drawn = resampling.resampled(docs, "good").join(docs, "doc_id").collect()
    assert sum(r["text"].startswith("w") for r in drawn) >= 0.97 * len(drawn)
    numbers = spark.range(30_000).select((F.col("id") * 7919 % 30_011).cast("double").alias("v"))
    values = sorted((r[0] for r in numbers.collect()), reverse=True)
    assert [resampling.kth_largest(numbers, "v", k) for k in (1, 12_345, 30_000)] == [values[0], values[12_344], values[-1]]


def test_revealing_terms_are_found_without_moving_texts(spark, monkeypatch):
    monkeypatch.setattr(pii, "BROADCAST_TERMS", 1)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        docs = spark.createDataFrame([(0, "zorro, 😀 zorro zorros Quill"), (1, "none here"), (2, None)], "row_number bigint, text string")
        strong = spark.createDataFrame([("zorro", 0.8), ("Quill", 1.0), ("absent", 1.0)], "term string, disclosure double")
        found = pii._term_spans(docs, strong, "row_number")
        assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
        rows = {r["row"]: sorted((s["start"], s["end"], s["disclosure"]) for s in r["terms"]) for r in found.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert rows == {0: [(0, 5, 0.8), (9, 14, 0.8), (22, 27, 1.0)]}
