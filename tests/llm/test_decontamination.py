import re
from collections import defaultdict

import pytest

from corpus_helpers import ODD_TEXTS, by_id, documents, prose
from reelfit.llm import decontamination


def plain_words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lowered)


def expected(texts, items, length):
    windows = defaultdict(set)
    for item_id, text in items:
        w = plain_words(text)
        for i in range(max(len(w) - length, 0) + 1 if w else 0):
            windows[tuple(w[i : i + length])].add(item_id)
    for text in texts:
        w = plain_words(text)
        hit, found = [False] * len(w), set()
        for pattern, owners in windows.items():
            for i in range(len(w) - len(pattern) + 1):
                if tuple(w[i : i + len(pattern)]) == pattern:
                    hit[i : i + len(pattern)] = [True] * len(pattern)
                    found |= owners
        yield len(w), hit, sorted(str(i) for i in found if i is not None)


@pytest.mark.parametrize("item_bytes", [decontamination.ITEM_BYTES, 200])
def test_passages_match_brute_force(spark, monkeypatch, item_bytes):
    monkeypatch.setattr(decontamination, "ITEM_BYTES", item_bytes)  # the small one needs several passes
    shared, other = prose(1, 25), prose(2, 25)
    items = [
        (1, shared), (2, shared), (2, f"More. {shared}"), (3, other.upper()), (4, "three short words"), (5, "Zwei wörter"),
        (6, None), (7, " .,! "), (None, prose(5, 12)), (8, "a b " * 10),
    ]
    texts = [
        *ODD_TEXTS[:6], shared, f"x {shared[20:200]} y", other.replace(" ", ", "), " ".join(other.split()[:9]),
        "Three, short - WORDS three short words", "zwei wörter", "zwei wörtern", prose(5, 12), "b a " * 30,
        f"{prose(3, 3000)} {shared} {prose(4, 100)} {other}", f"{shared} {shared}",
    ]
    rows = spark.createDataFrame(items, "item_id bigint, text string")
    got = by_id(decontamination.find_passages(documents(spark, texts), rows))
    for i, (n_words, hit, found) in enumerate(expected(texts, items, 10), 1):
        marked = [False] * n_words
        for first, end in got[i]["hits"]:
            marked[first:end] = [True] * (end - first)
        assert (got[i]["n_words"], marked, got[i]["items"]) == (n_words, hit, found), i


def test_empty_tables_have_no_passages(spark):
    none = spark.createDataFrame([], "item_id bigint, text string")
    assert decontamination.find_passages(documents(spark, []), none).count() == 0
    assert by_id(decontamination.find_passages(documents(spark, ["some words"]), none))[1]["items"] == []
