"""SimHash components against plain Python, on small made-up texts and fingerprints."""

import random
import re

import numpy as np
import xxhash

from fleetlens.llm import queries, simhash
from fleetlens.llm.ngram_join import _forest


def plain_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    grams = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, ids):
    """Smallest id that each item can reach, by comparing all pairs."""
    reach = list(range(len(prints)))
    for _ in prints:
        before = list(reach)
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if bin(a ^ b).count("1") <= 2:
                    reach[i] = reach[j] = min(reach[i], reach[j])
        if reach == before:
            break
    return [min((x for x, r in zip(ids, reach) if r == own and x is not None), default=None) for own in reach]


def test_components_match_plain_python(spark):
    rng = random.Random(1)
    base = [" ".join(rng.choice("ÄB cd Éf gh ij kl mn".split()) + str(rng.randrange(40)) for _ in range(300)) for _ in range(6)]
    texts = [None, "", " \t\n", "One", "one", "two words", "a b c d"]
    for text in base:
        for _ in range(12):
            words = text.split()
            for _ in range(rng.randrange(3)):
                words[rng.randrange(300)] = "Changed"
            texts.append("  ".join(words))
    rows = [(i if i != 9 else None, t, 1, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, print int, component_id string")
    got = {r["doc_id"]: r for r in queries.simhash_components(docs).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    wanted = plain_components(prints, [r[0] for r in rows])
    assert len({*wanted}) > 5 and len({*wanted}) < len(texts) / 2
    for (doc_id, *_), print_, component in zip(rows, prints, wanted):
        assert (got[doc_id]["fingerprint"], got[doc_id]["component_id"]) == (f"{print_:016x}", component)
    assert simhash.simhash_components(docs.limit(0)).count() == 0


def test_a_large_bucket_is_compared_in_blocks(spark, monkeypatch):
    rng = random.Random(2)
    monkeypatch.setattr(simhash, "BLOCK_ROWS", 50)
    seeds = [rng.getrandbits(64) for _ in range(40)]
    prints = {s ^ sum(1 << b for b in rng.sample(range(60), rng.randrange(4))) for s in seeds for _ in range(10)} | {
        seeds[0] ^ sum(1 << b for b in rng.sample(range(10), rng.randrange(11))) for _ in range(300)
    }
    signed = np.array(sorted(prints), np.uint64).view(np.int64)
    frame = spark.createDataFrame([(int(p),) for p in signed], "print bigint")
    links = simhash._links(frame, 2).collect()
    place = {int(p): i for i, p in enumerate(signed)}
    i, j = np.array([(place[a], place[b]) for a, b in links]).T
    near = np.argwhere(np.bitwise_count(signed.view(np.uint64)[:, None] ^ signed.view(np.uint64)[None, :]) <= 2).T
    assert np.array_equal(_forest(len(signed), i, j), _forest(len(signed), *near))
