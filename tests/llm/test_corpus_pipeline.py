import corpus_pipeline
from corpus_helpers import prose


def good(seed):
    return f"{prose(seed, 30).capitalize()}.\n{prose(seed + 500, 20).capitalize()}."


def bad(seed):
    return f"{prose(seed, 30).upper()}!!\n{prose(seed, 10)} | | |"


def test_all_stages_together(spark, scratch):
    # Made-up texts: good ones, bad ones, copies, near copies and a passage in two documents.
    rows = [(i, good(i)) for i in range(60)] + [(100 + i, bad(i)) for i in range(60)]
    labels = [(i, 1) for i in range(60)] + [(100 + i, 0) for i in range(60)]
    shared = prose(900, 60).capitalize()
    rows += [
        (7, bad(700)),  # a bad row with the id of a good one
        (200, good(3)), (200, good(3)),
        (201, f"{prose(901, 200)}."), (202, f"{prose(901, 200)} more."),
        (203, f"{shared}. {prose(902, 50)}."), (204, f"{prose(903, 50).capitalize()}. {shared}."),
        (None, good(904)), (205, None),
    ]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id bigint, text string, source string")
    docs.repartition(3).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, quality int").write.parquet(f"{scratch}/labels.parquet")

    kept = corpus_pipeline.good_documents(spark, docs, scratch)
    assert kept.columns == docs.columns
    left = {(r["doc_id"], r["text"]) for r in kept.collect()}
    assert {(i, good(i)) for i in range(60)} <= left and (None, good(904)) in left
    assert not left & {(7, bad(700)), *((100 + i, bad(i)) for i in range(60))}

    batches = corpus_pipeline.run(spark, scratch)
    ids = {r["doc_id"] for r in batches.select("doc_id").distinct().collect()}
    assert set(range(60)) <= ids and not ids & {200, 202, *range(100, 160)}
    assert {201, 203, 204} <= ids
    lengths = batches.groupBy("doc_id").agg({"n_tokens": "sum"})
    tokens = {r[0]: r[1] for r in lengths.collect()}
    assert tokens[204] < tokens[203] * 0.7  # the passage went from the later document
