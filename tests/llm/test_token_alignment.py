"""Token alignment against a plain version that encodes whole texts, on small made-up texts."""

import hashlib
import os
import random
from collections import Counter

from fleetlens.llm import queries
from fleetlens.llm.rows import with_row_numbers
from fleetlens.llm.token_alignment import aligned


def plain_tokens(text):
    """(ids, byte strings) of both tokenisers over the whole text."""
    import sentencepiece
    import tokenizers
    from tokenizers.decoders import ByteLevel

    folder = os.environ["TOKENIZER_DIR"]
    a = tokenizers.Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    coded = a.encode(" " + text, add_special_tokens=False)
    alphabet = [*range(33, 127), *range(161, 173), *range(174, 256)]
    chars = {chr(b): b for b in alphabet} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in alphabet)}
    b = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    ids = b.encode(text)
    pieces = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids]
    assert ByteLevel().decode(coded.tokens) == " " + text
    return (coded.ids, [bytes(chars[c] for c in t) for t in coded.tokens]), (ids, pieces)


def plain_groups(text):
    if not text:
        return []
    (a, of_a), (b, of_b) = plain_tokens(text)
    if b"".join(of_a) != (" " + text).encode() or b"".join(of_b) != (" " + text).encode():
        return []
    groups, own, other, i, j, at, to = [], [], [], 0, 0, 0, 0
    while i < len(a) or j < len(b):
        if at <= to and i < len(a):
            own.append(a[i])
            at += len(of_a[i])
            i += 1
        else:
            other.append(b[j])
            to += len(of_b[j])
            j += 1
        if at == to and own and other:
            groups.append((own, other))
            own, other = [], []
    return groups


def test_groups_and_corpus_counts_match_whole_texts(spark):
    rng = random.Random(4)
    # Made-up pieces: blanks, line ends, scripts without blanks, special tokens as text, and the blank sign itself.
    bits = ["word", "Überzug", "don't", " ", "  ", "\n", "\n\n ", "\t", "漢字かな", "<|endoftext|>", "</s>", "<0x41>", "12345", "!?…", "🙂", " ", "é", "\x1c", "ﬁ", "한국어"]
    texts = [None, "", " ", "a ", "  a  b ", "▁x", "plain", "plain", "x" * 3000, "漢字" * 500]
    texts += ["".join(rng.choice(bits) + rng.choice(["", " ", " "]) for _ in range(rng.randrange(1, 300))) for _ in range(60)]
    rows = [(i if i != 4 else None, t, 5) for i, t in enumerate(texts)]
    docs = with_row_numbers(spark.createDataFrame(rows, "doc_id bigint, text string, n_a int"), "row_number")
    whole = [plain_groups(t) for t in texts]
    pairs = [Counter((x, y) for own, other in groups for x in own for y in other) for groups in whole]
    counts = Counter(p for found in pairs for p in found)
    most = Counter()
    for (x, _), n in counts.items():
        most[x] = max(most[x], n)
    got = {r["doc_id"]: r for r in queries.token_links(docs).collect()}
    for (doc_id, text, _), groups, found in zip(rows, whole, pairs):
        line = ";".join(f"{','.join(map(str, own))}|{','.join(map(str, other))}" for own, other in groups)
        assert tuple(got[doc_id])[1:] == (
            sum(len(own) for own, _ in groups), sum(len(other) for _, other in groups), len(groups), sum(found.values()),
            sum(n for p, n in found.items() if counts[p] == most[p[0]]), sum(n * counts[p] for p, n in found.items()),
            hashlib.sha256(line.encode()).hexdigest() if line else "",
        ), text
    files = [f"{os.environ['TOKENIZER_DIR']}/{f}" for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    for size in (7, 100):  # all but the shortest texts are put together from many parts
        cut = {r["doc_id"]: r for r in aligned(docs, *files, part_bytes=size).collect()}
        for (doc_id, *_), groups, found in zip(rows, whole, pairs):
            line = ";".join(f"{','.join(map(str, own))}|{','.join(map(str, other))}" for own, other in groups)
            assert cut[doc_id]["groups"] == line
            assert {(p["a"], p["b"]): p["links"] for p in cut[doc_id]["pairs"]} == found
    assert queries.token_links(docs.limit(0)).count() == 0
