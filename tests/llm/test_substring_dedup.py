import random
from collections import Counter

from orchard.llm.substring_dedup import WINDOW, drop_repeated_passages


def expected(rows):
    texts = [(-1 if i is None else i, i, (text or "").encode().split()) for i, text, *_ in rows]
    first = {}
    for order, _, words in texts:
        for k in range(len(words) - WINDOW + 1):
            window = tuple(words[k : k + WINDOW])
            first[window] = min(first.get(window, (order, k)), (order, k))
    out = Counter()
    for order, i, words in texts:
        gone = set()
        for k in range(len(words) - WINDOW + 1):
            if first[tuple(words[k : k + WINDOW])] < (order, k):
                gone.update(range(k, k + WINDOW))
        kept = b" ".join(w for k, w in enumerate(words) if k not in gone)
        out[i, len(words), len(gone), kept.decode()] += 1
    return out


def result(docs):
    return Counter((r.doc_id, r.n_words, r.n_removed, r.kept_text) for r in drop_repeated_passages(docs).collect())


def test_passages_match_brute_force(odd_documents):
    rows, docs = odd_documents
    got = result(docs)
    assert got == expected(rows)
    assert sum(n_removed for _, _, n_removed, _ in got)


def test_few_words_in_many_orders(spark):
    """Made-up texts of very few words, which repeat at all distances."""
    rng = random.Random(1)
    parts = [["x"] * 25, list("abcdefghijklmnopqrstuvwxyz"), list("pqrs") * 3, list("zyxwvutsrqponmlkjihgfedcba") * 2]
    rows = []
    for i in range(150):
        words = [w for _ in range(rng.randrange(6)) for w in rng.choice(parts)[rng.randrange(5) :]]
        rows.append((rng.choice([None, i, i, i, 5]), " ".join(words)))
    assert result(spark.createDataFrame(rows, "doc_id long, text string").repartition(6)) == expected(rows)


def test_common_phrase_in_many_surroundings(spark):
    """Made-up texts that share one phrase, and few of them a passage around it."""
    rng = random.Random(2)
    phrase = "all rights reserved by the owner of this page".split()
    rows = []
    for i in range(400):
        around = [f"w{rng.randrange(10**6)}" for _ in range(40)] if i % 20 else [f"s{k}" for k in range(40)]
        rows.append((i, " ".join(around[:20] + phrase + around[20:])))
    got = result(spark.createDataFrame(rows, "doc_id long, text string").repartition(6))
    assert got == expected(rows)
    assert sum(n_removed > 0 for _, _, n_removed, _ in got) == 19


def test_removed_ranges_are_maximal(spark):
    passage = " ".join(f"p{k}" for k in range(30))
    docs = spark.createDataFrame([(1, f"a {passage} b"), (2, f"c d {passage} e")], "doc_id long, text string")
    found = {r.doc_id: [tuple(x) for x in r.repeats] for r in drop_repeated_passages(docs).collect()}
    assert found == {1: [], 2: [(2, 32)]}


def test_no_documents(no_documents):
    assert drop_repeated_passages(no_documents).count() == 0
