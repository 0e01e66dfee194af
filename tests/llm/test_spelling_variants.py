from collections import Counter

import pytest

from orchard.llm import spelling_variants as spelling


def one_edit(a, b):
    """Whether deleting one letter of the longer word, or one of each, makes them equal."""
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:k] + long[k + 1 :] == short for k in range(len(long)))


def expected(words, min_chars=5, min_count=3):
    n = {w: c for w, c in Counter(w for w in words if w and len(w) >= min_chars).items() if c >= min_count}
    near = {w: sorted((v for v in n if one_edit(w, v)), key=lambda v: (-n[v], v)) for w in n}
    form = {w: vs[0] if vs and n[vs[0]] >= 2 * n[w] else None for w, vs in near.items()}

    def root(w):
        return w if form[w] is None else root(form[w])

    return {(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


# Made up: misspellings in chains, ties, doubled letters, accents and one very long word.
STEMS = ["orchard", "orchards", "orchird", "orchrd", "oorchard", "archard", "aaaaa", "aaaaaa", "aaaaaaa", "aaaba", "élève",
         "éleve", "eleve", "levee", "short", "shirt", "shore", "tiny", "x" * 5000, "x" * 4999 + "y", "x" * 4998]
WORDS = [w for k, stem in enumerate(STEMS) for w in [stem] * (3 + k * k % 50)] + ["seldom", "seldon", "", None]


@pytest.mark.parametrize("block", [512, 2])
def test_variants_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(spelling, "BLOCK", block)
    frame = spark.createDataFrame([(w, "x") for w in WORDS], "word string, near string").repartition(4)
    assert {tuple(r) for r in spelling.spelling_variants(frame).collect()} == expected(WORDS)


def test_long_chains_lead_to_their_root(spark):
    chain = ["abcde" + "f" * k for k in range(9)]
    words = [w for k, w in enumerate(chain) for _ in range(3 * 2**k)]
    found = spelling.spelling_variants(spark.createDataFrame([(w,) for w in words], "word string")).collect()
    assert {r.root for r in found} == {chain[-1]} and {r.word: r.form for r in found} == dict(zip(chain, [*chain[1:], None]))


def test_words_of_texts(spark):
    rows = [(1, "L'Été, ÉTÉ été! don't—x_y Ÿ 2nd"), (2, None), (3, ""), (None, "Zed")]
    found = spelling.corpus_words(spark.createDataFrame(rows, "doc_id long, text string"))
    assert [tuple(r) for r in found.collect()] == [
        (1, w) for w in ["l", "Été", "ÉtÉ", "été", "don", "t", "x", "y", "nd"]
    ] + [(None, "zed")]


def test_variants_of_documents_match_brute_force(spark, odd_documents):
    words = spelling.corpus_words(odd_documents[1])
    assert {tuple(r) for r in spelling.spelling_variants(words).collect()} == expected([r.word for r in words.collect()])


def test_no_words(no_documents):
    assert spelling.spelling_variants(spelling.corpus_words(no_documents)).isEmpty()
