"""The n-gram tries against a model kept in plain dictionaries."""

import math
import zlib
from collections import Counter

import pytest

from corpus_helpers import ODD_TEXTS, by_id, documents, prose, words

from reelfit.llm import ngram_model


def rounded(chance):
    """The chance as a node holds it: rounded down to a step, nothing below the last one."""
    steps = math.ceil(-math.log10(chance) / ngram_model.QUANTUM - 1e-9) if chance else ngram_model.UNSEEN
    return 10 ** (-ngram_model.QUANTUM * steps) if steps < ngram_model.UNSEEN else 0.0


def plain_scores(texts, order):
    """log10 probabilities of all texts from dictionaries of n-grams."""
    runs = {i: ["<end>"] * (order - 1) + words(t) + ["<end>"] for i, t in enumerate(texts, 1)}
    seen, follow = Counter(), Counter()
    for i, run in runs.items():
        if zlib.crc32(str(i).encode()) % 7 != 2:
            for at in range(order - 1, len(run)):
                for k in range(order):
                    seen[tuple(run[at - k : at + 1])] += 1
                    follow[tuple(run[at - k : at])] += 1
    outcomes = follow[()] + sum(len(gram) == 1 for gram in seen) + 1
    scores = {}
    for i, run in runs.items():
        alone = after = 0.0
        for at in range(order - 1, len(run)):
            chance = (seen[(run[at],)] + 1) / outcomes
            alone += math.log10(chance)
            for k in range(1, order):
                total = follow[tuple(run[at - k : at])] + ngram_model.PRIOR
                chance = rounded(seen[tuple(run[at - k : at + 1])] / total) + rounded(ngram_model.PRIOR / total) * chance
            after += math.log10(chance)
        top = max(alone, after)
        scores[i] = top + math.log10((10 ** (alone - top) + 10 ** (after - top)) / 2)
    return scores


@pytest.mark.parametrize("order, block_tokens", [(2, 1 << 20), (2, 500), (3, 400)])
def test_scores_equal_those_of_a_dictionary_model(spark, order, block_tokens):
    # Made-up texts; "the" is every second word of half of them, so its successors are split.
    texts = [prose(i % 25, 60) for i in range(40)]
    texts += ["the ".join(prose(i, 60).split(" ")) for i in range(20)]
    texts += [" the ".join(prose(i, 60).split(" ")) for i in range(40)]
    texts += [t for t in ODD_TEXTS if len(t or "") < 1000]
    got = by_id(ngram_model.score_texts(documents(spark, texts), order, block_tokens))
    want = plain_scores(texts, order)
    assert got.keys() == want.keys()
    for i, score in want.items():
        assert math.isclose(got[i]["score"], score, rel_tol=1e-9), (i, texts[i - 1])


def test_an_empty_table_has_no_scores(spark):
    assert ngram_model.score_texts(documents(spark, [])).count() == 0
