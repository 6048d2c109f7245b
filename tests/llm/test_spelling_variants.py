import random
from collections import Counter

from corpus_helpers import documents
from reelfit.llm.spelling_variants import group_variants


def near(a, b):
    """One letter inserted, deleted or replaced."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_groups_match_all_pairs(spark):
    draw = random.Random(4)
    # Made-up words over few letters, so that many are near each other and runs of a letter occur.
    words = ["".join(draw.choices("abé", k=draw.randint(3, 6))) for _ in range(150)]
    texts = [" ".join(w for w in words for _ in range(draw.choice([0, 1, 2, 5, 30]))) for _ in range(4)]
    texts += [None, "", "12 ÷ 3", "Aaaa1AAAA-aaaa", "ÀBBB"]
    counts = Counter()
    for text in texts:
        run = ""
        for c in (text or "") + " ":
            if "a" <= c <= "z" or "A" <= c <= "Z" or "À" <= c <= "ÿ":
                run += c.lower() if c < "a" else c
            elif run:
                counts[run] += 1
                run = ""
    known = {w: n for w, n in counts.items() if len(w) >= 4 and n >= 2}
    want = {}
    for w, n in known.items():
        others = [v for v in known if near(w, v)]
        best = min(others, key=lambda v: (-known[v], v), default=None)
        want[w] = (best if best and known[best] >= 3 * n else None, n, len(others))
    got = group_variants(documents(spark, texts), letters=4, occurrences=2, ratio=3).collect()
    assert {r["word"]: (r["form"], r["n"], r["n_near"]) for r in got} == want
    assert any(form for form, _, _ in want.values())
    for r in got:
        root = r["word"]
        while want[root][0]:
            root = want[root][0]
        assert r["root"] == root and r["form_n"] == known.get(r["form"])


def test_texts_without_words_have_no_groups(spark):
    for texts in ([], [None, "", "1 2 3"]):
        assert group_variants(documents(spark, texts)).count() == 0
