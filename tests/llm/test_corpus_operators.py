import hashlib
import math
import os
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from corpus_helpers import ODD_TEXTS, by_id, documents, prose, words
from reelfit.llm import (
    chunk_encoding,
    exact_dedup,
    line_quality,
    near_dedup,
    ngram_model,
    packing,
    repeated_passages,
    token_files,
    url_filter,
    vector_dedup,
)


def tokenizer_file(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    return open(path).read(), Tokenizer.from_file(path)


def test_exact_copies_keep_the_longest_text(spark):
    got = by_id(exact_dedup.mark_copies(documents(spark, ["a b", "ab", "a  b", None, "", "c"])))
    assert [got[i]["keep_id"] for i in range(1, 7)] == [3, 3, 3, 4, 4, 6]
    assert [got[i]["group_size"] for i in range(1, 7)] == [3, 3, 3, 2, 2, 1]
    assert got[6]["text_sha256"] == hashlib.sha256(b"c").hexdigest()
    assert exact_dedup.mark_copies(documents(spark, [])).count() == 0


@pytest.mark.parametrize("size", [4, 5])
def test_near_duplicates_match_all_pairs(spark, size):
    base, passage = prose(3, 100).split(), prose(9, 60)
    texts = [*ODD_TEXTS, " ".join(base)]
    for i in range(0, 60, 4):  # one to fifteen changed words
        base = [*base[:i], f"new{i}", *base[i + 1 :]]
        texts.append(" ".join(base))
    # A passage in otherwise different documents, most of them made up by it.
    texts += [f"{passage} {prose(i, 4 + i % 25)}" for i in range(100, 160)]
    # Short texts and one changed word at the end.
    texts += [f"{prose(i // 3, 8 + i % 5)} {i % 2}" for i in range(600, 630)]
    sets = []
    for text in texts:
        w = words(text)
        sets.append({tuple(w[i : i + size]) for i in range(len(w) - size + 1)} if len(w) >= size else {tuple(w)} - {()})
    group = list(range(len(texts)))
    alike = [
        (a, b) for a, x in enumerate(sets) for b, y in enumerate(sets[:a]) if x and y and 100 * len(x & y) >= 80 * len(x | y)
    ]
    changed = True
    while changed:
        changed = False
        for a, b in alike:
            if group[a] != group[b]:
                group[a] = group[b] = min(group[a], group[b])
                changed = True
    got = by_id(near_dedup.find_near_duplicates(documents(spark, texts), words=size))
    assert [got[i + 1]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]
    assert [got[i + 1]["component_id"] - 1 for i in range(len(texts))] == group


def test_repeated_passages_match_brute_force(spark):
    passage = prose(4, 40)
    texts = [*ODD_TEXTS[:6], passage, "x " + passage[5:180] + " y", passage * 2, "ab" * 120, "\u00e9" * 150]
    seen, want = set(), []
    for text in texts:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - 99):
            gone[i : i + 100] |= data[i : i + 100] in seen
            seen.add(data[i : i + 100])
        want.append((int(gone.sum()), bytes(np.frombuffer(data, np.uint8)[~gone])))
    got = by_id(repeated_passages.remove_repeats(documents(spark, texts).repartition(5)))
    assert [(got[i + 1]["n_removed"], bytes(got[i + 1]["kept"])) for i in range(len(texts))] == want


def test_token_files_return_the_ids_that_were_written(spark, scratch):
    content, tokenizer = tokenizer_file("byte_bpe_50k.json")
    index = token_files.write_token_files(documents(spark, ODD_TEXTS), content, f"{scratch}/files", sequence=16)
    index.write.parquet(f"{scratch}/index")
    got = by_id(token_files.read_token_files(spark.read.parquet(f"{scratch}/index")))
    start = 0
    for i, text in enumerate(ODD_TEXTS, 1):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert (got[i]["start"], got[i]["n_tokens"]) == (start, len(ids))
        assert got[i]["ids_crc32"] == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_chunk_encoding_equals_the_library(spark):
    content, tokenizer = tokenizer_file("word_bpe_49k.json")
    got = by_id(chunk_encoding.encode_and_decode(documents(spark, ODD_TEXTS), content))
    for i, text in enumerate(ODD_TEXTS, 1):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert got[i]["ids_sha256"] == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        assert got[i]["decoded_sha256"] == hashlib.sha256(decoded.encode()).hexdigest()


def test_quality_model_learns_from_labels(spark):
    good = [f"{prose(i, 30).capitalize()}.\n{prose(i + 500, 20)}." for i in range(60)]
    bad = [f"{prose(i, 30).upper()}!!\n{prose(i, 10)} | | |" for i in range(60)]
    docs = documents(spark, [*good, *bad, None, ""])
    labels = spark.createDataFrame([(i + 1, int(i < 60)) for i in range(120)], "doc_id bigint, quality int")
    got = by_id(line_quality.score_documents(docs, labels))
    assert len(got) == 122 and all(0 <= r["score"] <= 1 for r in got.values())
    assert all(got[i + 1]["predicted"] == int(i < 60) for i in range(120) if got[i + 1]["held_out"])
    unlabelled = line_quality.score_documents(docs, labels.filter("doc_id < 0"))
    assert unlabelled.filter("abs(score - 0.5) > 1e-9").count() == 0


def test_quality_model_learns_from_the_end_of_long_texts(spark):
    # Made-up texts: all start alike, and only the later lines tell good from bad.
    start = f"{prose(1, 8)}.\n" * 70
    texts = [start + (f"{prose(i, 8)}.\n" if i % 2 else f"{prose(i, 8).upper()} | | |\n") * 200 for i in range(60)]
    labels = spark.createDataFrame([(i + 1, i % 2) for i in range(60)], "doc_id bigint, quality int")
    got = by_id(line_quality.score_documents(documents(spark, texts), labels))
    assert all(got[i + 1]["predicted"] == i % 2 for i in range(60))


def test_ngram_base_counts_are_exact_and_copies_score_higher(spark):
    texts = [prose(i, 50) for i in range(40)]
    texts += [*ODD_TEXTS[:6], *texts]
    got = by_id(ngram_model.score_texts(documents(spark, texts)))
    tokens = {i: [*words(t), None] for i, t in enumerate(texts, 1)}
    counts = Counter(w for i, t in tokens.items() if zlib.crc32(str(i).encode()) % 7 != 2 for w in t)
    n = sum(counts.values())
    for i, t in tokens.items():
        base = sum(math.log10((counts[w] + 1) / (n + len(counts) + 1)) for w in t)
        assert math.isclose(got[i]["base_score"], base, rel_tol=1e-9)
        assert got[i]["n_known"] == sum(counts[w] > 0 for w in t)
        assert got[i]["score"] >= base - 0.31
    assert sum(r["score"] - r["base_score"] for r in got.values() if r["held_out"]) > 0


def test_elias_fano_finds_what_it_holds():
    rng = np.random.default_rng(5)
    for n in (0, 1, 7, 5000):
        held = np.unique(np.concatenate([rng.integers(0, 1 << 63, n, np.uint64), np.arange(n, dtype=np.uint64)]))
        level = ngram_model.EliasFano.encode(held)
        assert (level.find(held) == np.arange(len(held))).all()
        others = np.setdiff1d(rng.integers(0, 1 << 63, 100, np.uint64), held)
        assert (level.find(others) == -1).all()


def test_linked_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    centre = rng.normal(size=8)
    vectors = [list(map(float, centre + rng.normal(size=8) * s)) for s in (0, 0, 0.05, 0.05, 0.1, 0.1, 1, 1)]
    vectors += [None, [], [0.0] * 8, [float("nan")] * 8, [None] * 8]
    rows = [(i, v, 1 if i else None, "z") for i, v in enumerate(vectors)]
    got = {r["vec_id"]: r for r in vector_dedup.link_vectors(
        spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int, home string")).collect()}
    usable = {i: np.array(v) / np.linalg.norm(v) for i, v in enumerate(vectors[:8]) if i}
    for i in range(len(vectors)):
        links = [j for j in usable if i in usable and j != i and usable[i] @ usable[j] >= 0.98]
        assert got[i]["n_links"] == len(links)
        assert got[i]["component_id"] <= min([i, *links])


def test_url_rules(spark):
    urls = ["http://WWW.Example.com/en/a", "x://example.com/en/?q", "https://a.b.com/x", "http://a.net/fr/", "http://net/es/x#y",
            "http://notexample.com", None, "no scheme", "http://a.org/.net/es/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    got = {r["page_id"]: (r["rule"], r["verdict"]) for r in url_filter.judge_urls(pages).collect()}
    assert [got[i] for i in range(9)] == [
        ("www.example.com/en/", "allow"), ("example.com/en/", "block"), ("com/", "allow"), ("net/fr/", "block"),
        ("net/es/", "block"), (None, "allow"), (None, "allow"), (None, "allow"), (None, "allow"),
    ]


def test_packing_covers_every_token_within_the_budget(spark):
    assert packing.bucket_lengths([1, 2, 10], [5, 5, 1], 2) == [2, 10]
    content, tokenizer = tokenizer_file("byte_bpe_50k.json")
    texts = [*ODD_TEXTS, prose(8, 300).replace(" ", "")]
    got = packing.pack(documents(spark, texts), content, max_length=100, buckets=3, token_budget=400).toPandas()
    lengths = [len(tokenizer.encode(t or "", add_special_tokens=False).ids) for t in texts]
    assert got.groupby("doc_id")["n_tokens"].sum().tolist() == lengths
    assert got["n_tokens"].max() == 100
    batches = got.groupby(["bucket_length", "batch"])["slot"].agg(["size", "nunique"])
    assert (batches["size"] == batches["nunique"]).all()
    assert (batches["size"] * batches.index.get_level_values(0) <= 400).all()


def test_one_of_several_repeated_rows_stays(spark):
    rows = [(1, prose(6, 40)), *[(2, prose(7, 40))] * 3, (3, "other"), (3, "third"), (None, "x"), (None, "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    once = sorted(set(rows[:-2])) + rows[-2:]
    for stage in (corpus_pipeline.distinct_documents, corpus_pipeline.different_documents):
        got = [tuple(r) for r in stage(spark, docs, "").collect()]
        assert sorted(got, key=str) == sorted(once, key=str)


def test_repeated_rows_are_not_multiplied_when_passages_are_cut(spark):
    passage = prose(6, 40)
    rows = [(1, f"{passage} first"), *[(2, f"second {passage}")] * 3, (3, "other"), (3, "third")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = sorted(tuple(r) for r in corpus_pipeline.unrepeated_texts(spark, docs, "").collect())
    assert got == [(1, f"{passage} first"), (2, "second "), (3, "other"), (3, "third")]
