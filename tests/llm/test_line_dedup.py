from collections import Counter, defaultdict

from orchard.llm.line_dedup import drop_shared_lines

BLANKS = " \t\n\x0b\f\r"
LOWER = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}


def expected(rows):
    def key(line):
        return line.strip(BLANKS).translate(LOWER)

    holders = defaultdict(set)
    for i, text, *_ in rows:
        for line in (text or "").split("\n"):
            if i is not None:
                holders[key(line)].add(i)
    out = Counter()
    for i, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or i == max(holders[key(x)])]
        out[i, len(lines), len(lines) - len(kept), "\n".join(kept)] += 1
    return out


def test_lines_match_brute_force(odd_documents):
    rows, docs = odd_documents
    result = drop_shared_lines(docs)
    assert result.columns == ["doc_id", "text", "version", "line_dedup"]
    got = Counter((r["doc_id"], *r["line_dedup"]) for r in result.collect())
    assert got == expected(rows)
    assert any(n_dropped for _, _, n_dropped, _ in got)


def test_no_documents(no_documents):
    assert drop_shared_lines(no_documents).count() == 0
