from collections import Counter

import pytest

from hourglass.llm import repeated_passages

from .rows import ODD, by_id, prose, table


def literal(texts, width):
    words = [(text or "").encode().split() for text in texts]
    seen = Counter(tuple(x[k:k + width]) for x in words for k in range(len(x) - width + 1))
    for own in words:
        covered = [False] * len(own)
        for k in range(len(own) - width + 1):
            if seen[tuple(own[k:k + width])] > 1:
                covered[k:k + width] = [True] * width
        yield b" ".join(w for w, gone in zip(own, covered) if not gone).decode(), len(own), sum(covered)


def corpus():
    passage, common = prose("passage", 60), prose("common", 40)
    texts = ODD + [prose(k, 200) for k in range(12)]
    texts += [f"{prose(100 + k, 30)} {passage} {prose(200 + k, k)}" for k in range(5)]
    texts += [f"{common} {common[:50]} {common}", prose("short", 34), prose("short", 34), prose("just", 35), prose("just", 35)]
    return texts + ["tick " * 500, "tick tock " * 40] + [f"{common}\n{prose(300 + k, 5)}" for k in range(60)]


@pytest.mark.parametrize("width", [35, 4, 1])
def test_matches_counting_every_window(spark, width):
    texts = corpus()
    found = by_id(repeated_passages.remove_repeats(table(spark, texts), window_words=width))
    assert [found[k][1:] for k in range(1, len(texts) + 1)] == list(literal(texts, width))


def test_a_crowded_sketch_changes_no_result(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "BLOCK", 8)
    monkeypatch.setattr(repeated_passages, "MOST_CELLS", 8)
    texts = corpus()
    found = by_id(repeated_passages.remove_repeats(table(spark, texts)))
    assert [found[k][1:] for k in range(1, len(texts) + 1)] == list(literal(texts, 35))


def test_repeated_rows_missing_ids_and_kept_columns(spark):
    text = prose(1, 40)
    found = repeated_passages.remove_repeats(table(spark, [(None, text), (3, text), (3, text), (4, "left as is")]), keep=("row", "text"))
    assert sorted((row.doc_id or 0, row.n_removed, row.row.text) for row in found.collect()) == [
        (0, 40, text), (3, 40, text), (3, 40, text), (4, 0, "left as is")]
    assert repeated_passages.remove_repeats(table(spark, [])).count() == 0
