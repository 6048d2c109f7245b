"""Small made-up corpora for the text operators."""

import re

SCHEMA = "doc_id bigint, text string, held_out string, count string, bucket string"


def documents(spark, texts):
    """Rows with ids from 1; the further columns clash with names that operators use."""
    return spark.createDataFrame([(i, t, "x", None, "y") for i, t in enumerate(texts, 1)], SCHEMA)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def words(text):
    return re.findall("[^\x20\x09-\x0d]+", (text or "").lower())


def prose(seed, n):
    """``n`` made-up words that depend on the seed."""
    out, x = [], seed * 7919 + 17
    for _ in range(n):
        x = (x * 1103515245 + 12345) % (1 << 31)
        out.append("".join("abcdefghijklmnop"[x >> s & 15] for s in (8, 12, 16, 20)))
    return " ".join(out)


# Null, empty, blank, short, repeated, very long, and other scripts.
ODD_TEXTS = [None, "", " \n\t ", "one", "one", "Zwei  W\u00f6rter\n\n\nund   mehr", prose(1, 30000), prose(2, 60), prose(2, 60) + " end", "\U0001f600 <|endoftext|> \u4f60\u597d\r\n"]
