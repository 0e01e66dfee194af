import re
from collections import defaultdict

from orchard.llm.repetition import profile, with_repetition


def expected(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    starts = defaultdict(list)
    for k in range(len(words) - 2):
        starts[tuple(words[k : k + 3])].append(k)
    covered = {k + j for places in starts.values() if len(places) > 1 for k in places for j in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
        len(covered), failed,
    )


def test_measures_match_brute_force(odd_documents):
    rows, docs = odd_documents
    got = with_repetition(docs).select("doc_id", "text", "repetition.*").collect()
    assert len(got) == len(rows)
    for r in got:
        measures = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)
        assert measures == expected(r.text)
        assert not (r.base_failed and r.kept)


def test_verdict():
    varied = " ".join(f"word{k}" for k in range(100))
    assert profile(varied)[-1]
    assert profile(f"motto of the house\n{varied}\nmotto of the house")[-1]
    block = " ".join(f"part{k}" for k in range(30))
    assert not profile(f"{varied}\n{block}\n{block}\n{block}")[-1]
    assert not profile(None)[-1]


def test_no_documents(no_documents):
    assert with_repetition(no_documents).count() == 0
