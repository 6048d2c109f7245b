"""Spelling variants: rare words that differ by one letter from a much more frequent word.

Two words are near if one inserted, deleted or replaced letter turns one into the
other.  Near words are found exactly, without comparing words with each other:

1. The words of the corpus are counted inside each task, then over all tasks.
2. Two tries number the beginnings and the endings of all words: equal beginnings
   get the same node of the forward trie, equal endings the same node of the
   reversed one.
3. A word stands under the pair (node before, node behind) of each of its cuts.  A
   cut with a *gap* skips one letter; a *closed* cut skips none.  Words that meet
   with gaps at the same pair differ by the letter in the gap.  A word with a gap
   that meets a closed cut is that word with one more letter.

A pair of nodes belongs to one closed word at most and to at most one word with a gap
for each letter of the alphabet, so its words can be gathered whatever the size of the
corpus.  Each word takes its best neighbour and a count from there; the pairs of words
are never written out.
"""

from __future__ import annotations

import re
from collections import Counter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelfit.llm.tables import Steps
from reelfit.session import write_observed

# Letters: a-z, A-Z and the letters from U+00C0 to U+00FF; only A-Z are lower-cased.
RUN = re.compile("[A-Za-zÀ-ÿ]+")
LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
# Distinct words that a task counts before it passes the counts on.
COUNTED_WORDS = 500_000
# Beginnings shorter than this are numbered by their letters, which all lie below U+0100.
# Longer ones are numbered inside the one task that holds all words beginning like that.
SHARED_LETTERS = 3


def count_words(docs: DataFrame, letters: int) -> DataFrame:
    """(word, n): the words of at least ``letters`` letters in all texts, and how often they occur."""

    def count(batches):
        counts = Counter()

        def passed_on():
            by_word = Counter()
            for word, n in counts.items():
                if len(word) >= letters:
                    by_word[word.translate(LOWER)] += n
            counts.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(by_word.keys(), pa.string()), pa.array(by_word.values(), pa.int64())], names=["word", "n"]
            )

        for batch in batches:
            for text in batch["text"]:
                counts.update(RUN.findall(text.as_py() or ""))
                if len(counts) > COUNTED_WORDS:
                    yield passed_on()
        yield passed_on()

    counted = docs.select("text").mapInArrow(count, "word string, n bigint")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def with_trie_nodes(words: DataFrame, nodes: str, backwards: bool) -> DataFrame:
    """Add the array ``nodes``: the trie node of each beginning of the word, from none to all letters.

    With ``backwards`` the words are read from their end.  Words come sorted, so a word
    shares the nodes of what it has in common with the word before and opens new ones
    for the rest.  The result must be written before it is used twice: the numbers
    depend on how the words were spread over the tasks.
    """
    read = F.reverse("word") if backwards else F.col("word")
    ordered = (
        words.withColumn("__read", read)
        .repartition(F.substring("__read", 1, SHARED_LETTERS))
        .sortWithinPartitions("__read")
    )

    def number(batches):
        free = (TaskContext.get().partitionId() + 1) << 40
        last, path = "", [0]
        for batch in batches:
            paths = []
            for word in batch["__read"].to_pylist():
                same = 0
                while same < min(len(word), len(last)) and word[same] == last[same]:
                    same += 1
                path = path[: same + 1]
                for i in range(same + 1, len(word) + 1):
                    if i < SHARED_LETTERS:
                        path.append(path[-1] * 256 + ord(word[i - 1]))
                    else:
                        path.append(free)
                        free += 1
                last = word
                paths.append(path)
            rest = batch.drop_columns(["__read"])
            yield pa.RecordBatch.from_arrays([*rest.columns, pa.array(paths, pa.list_(pa.int64()))], names=[*rest.schema.names, nodes])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in words.schema.fields)
    return ordered.mapInArrow(number, f"{schema}, {nodes} array<bigint>")


def near_words(words: DataFrame, steps: Steps) -> DataFrame:
    """(word, n_near, best): how many words are near, and the most frequent of them.

    ``best`` is a struct of the neighbour's negative count and the neighbour, so the
    smallest is the most frequent, and the first in code-point order among equals.
    """
    numbered = steps.write(with_trie_nodes(words, "before", backwards=False), "forward-trie")
    numbered = steps.write(with_trie_nodes(numbered, "behind", backwards=True), "reversed-trie")
    # Deleting either of two equal neighbouring letters gives the same word, so only the
    # first letter of a run counts as deleted.
    cuts = F.expr(
        """concat(
          transform(sequence(0, length(word) - 1), i -> struct(
            before[i] AS p, behind[length(word) - 1 - i] AS s, true AS gap,
            i = 0 OR substring(word, i, 1) <> substring(word, i + 1, 1) AS first)),
          transform(sequence(0, length(word)), i -> struct(
            before[i] AS p, behind[length(word) - i] AS s, false AS gap, false AS first)))"""
    )
    cut = numbered.select("word", (-F.col("n")).alias("rank"), F.explode(cuts).alias("cut")).select("word", "rank", "cut.*")
    met = cut.groupBy("p", "s").agg(
        F.collect_list(F.when(F.col("gap"), F.struct("rank", "word", "first"))).alias("gaps"),
        F.min(F.when(~F.col("gap"), F.struct("rank", "word"))).alias("closed"),
    )
    met = met.filter("size(gaps) > 1 or (size(gaps) = 1 and closed is not null)")
    met = met.withColumn("gaps", F.array_sort("gaps")).withColumn("longer", F.expr("filter(gaps, g -> g.first)"))
    found = F.expr(
        """concat(
          transform(gaps, (g, i) -> struct(
            g.word AS word,
            size(gaps) - 1 + int(g.first AND closed IS NOT NULL) AS n_near,
            least(
              CASE WHEN size(gaps) > 1 THEN struct(gaps[int(i = 0)].rank AS rank, gaps[int(i = 0)].word AS word) END,
              CASE WHEN g.first THEN closed END) AS best)),
          CASE WHEN closed IS NOT NULL AND size(longer) > 0 THEN array(struct(
            closed.word AS word, size(longer) AS n_near, struct(longer[0].rank AS rank, longer[0].word AS word) AS best))
          ELSE array() END)"""
    )
    return met.select(F.explode(found).alias("f")).select("f.*").filter("n_near > 0").groupBy("word").agg(
        F.sum("n_near").cast("bigint").alias("n_near"), F.min("best").alias("best")
    )


def with_roots(forms: DataFrame, steps: Steps) -> DataFrame:
    """Add ``root``: where following ``form`` from word to word ends.

    Each round doubles the steps followed.  A form is several times as frequent as its
    word, so chains are short.
    """
    found = forms.withColumn("root", F.coalesce("form", "word"))
    moved = 1
    while moved:
        found = steps.write(found, "roots")
        onward = found.filter("root <> word").select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps.count += 1
        joined = found.join(onward, "root", "left")
        followed, seen = write_observed(
            joined.select(*forms.columns, F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")),
            f"{steps.folder}/{steps.count:03d}-followed",
            moved=F.count_if(F.col("moved")),
        )
        found, moved = followed.drop("moved"), seen["moved"]
    return found


def group_variants(docs: DataFrame, letters: int = 6, occurrences: int = 5, ratio: int = 5) -> DataFrame:
    """Group the words in the ``text`` of ``docs`` that look like variants of one spelling.

    A word is a whole run of letters, lower-cased (A-Z only), of at least ``letters``
    letters that occurs ``occurrences`` times or more.  Its ``form`` is its most frequent
    near word (among equals, the first in code-point order), if that one occurs at least
    ``ratio`` times as often; else null.

    Returns one row per word: word, form, root (the last word reached by following forms;
    the word itself without a form), n (occurrences), n_near (near words) and form_n (n of
    the form).  Null and empty texts have no words, repeated rows count each time, and
    columns other than ``text`` are not read.  Without words there are no rows.
    """
    if ratio < 2:
        raise ValueError("A form must be more frequent than its word, so that forms end somewhere")
    steps = Steps(docs.sparkSession, "spelling-variants")
    words = steps.write(count_words(docs, letters).filter(F.col("n") >= occurrences), "words")
    near = near_words(words, steps)
    known = -F.col("best.rank") >= ratio * F.col("n")
    forms = words.join(near, "word", "left").select(
        "word",
        F.when(known, F.col("best.word")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(known, -F.col("best.rank")).alias("form_n"),
    )
    return with_roots(forms, steps).select("word", "form", "root", "n", "n_near", "form_n")
