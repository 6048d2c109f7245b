from table_helpers import rows_of

from reelfit.operators.enrich import item_features


def test_feature_examples(spark):
    catalogue = spark.createDataFrame(
        [
            (1, "Été 😀 (2001)", "A|B|C"),
            (2, "A (1999) ", "A"),
            (3, "", ""),
            (4, "abcd", None),
            (5, "Up", "B|A"),
            (6, None, "A"),
        ],
        "item_id bigint, title string, genres string",
    )
    got = {r[0]: r[3:] for r in rows_of(item_features(catalogue))}
    assert got[1] == (12, 2, 2, "2001", True)
    assert got[2] == (9, 2, 0, "999)", False)
    assert got[3] == (0, 0, 0, "", False)
    assert got[4] == (4, 0, None, "abc", None)
    assert got[5] == (2, 0, 1, "U", True)
    assert got[6] == (None, None, 0, None, False)
