"""Licence notices in texts, found by voting for diagonals.

Every run of a few words of a text is joined, by its hash, with the places it has in the wording of
known notices.  A notice that stands in a text hits with all its runs at one offset between text
and wording: a diagonal.  Hits are counted per diagonal, and diagonals that lie side by side, as
words put in or left out leave them, are merged.  What is merged is a notice if its words match.

Hits carry the words they were hashed from, so texts are read once and never shuffled.  The wording
is a list given by the caller, so it can be broadcast.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: What lies between words: ASCII but for digits and letters.
BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Words hashed together: short names need all their words, longer notices may differ a little.
NAME_RUN, NOTICE_RUN = 2, 5
RUN = [f"word{i}" for i in range(NOTICE_RUN)]
#: Words of a text handled at a time.
STRIDE = 4096

Wording = Sequence[tuple[str, str]]  # (label, text)


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BETWEEN), "")


def _run(k: Column) -> Column:
    """The ``k`` words from a row's place on, as one text."""
    return F.when(k == NAME_RUN, F.concat_ws(" ", *RUN[:NAME_RUN])).otherwise(F.concat_ws(" ", *RUN))


def _wording_table(spark, wording: Wording, min_similarity: float) -> DataFrame:
    """Every run of words of the wording, with its hash and its place there."""
    rows = []
    for notice, (_, text) in enumerate(wording):
        words = [word for word in re.split(BETWEEN, text.lower()) if word]
        k = NAME_RUN if len(words) < NOTICE_RUN else NOTICE_RUN
        if len(words) < k:
            raise ValueError(f"a notice needs at least {k} words: {text!r}")
        runs = len(words) - k + 1
        # More words than this, put in or left out, would make a notice too different anyway.
        drift = int(runs * (1 / min_similarity - 1)) if k == NOTICE_RUN else 0
        rows += [(notice, i, k, runs, drift, *words[i:i + k], *[None] * (NOTICE_RUN - k)) for i in range(runs)]
    table = spark.createDataFrame(rows, "notice int, place int, k int, runs int, drift int, "
                                  + ", ".join(f"{name} string" for name in RUN))
    return table.select("notice", "place", "k", "runs", "drift", _run(F.col("k")).alias("run"),
                        F.xxhash64(*RUN).alias("hash"))


def text_runs(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id, text_md5, at`` and a column of ``RUN`` for each of the words from there on, for every word
    of every text.  Behind the last word they are null."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    text = F.col(text_col).cast("string")
    split = documents.select(F.col(id_col).alias("id"), F.md5(text).alias("text_md5"),
                             _words(F.translate(text, upper, lower)).alias("words"))
    # A very long text goes on in parts, so that its runs are never all in memory.  Parts overlap.
    starts = F.sequence(F.lit(0), F.size("words"), F.lit(STRIDE))
    length = STRIDE + NOTICE_RUN - 1
    parts = split.filter(F.size("words") > 0).select("id", "text_md5", F.inline(F.transform(starts, lambda s: F.struct(
        s.alias("start"), F.slice("words", s + 1, F.lit(length)).alias("part")))))
    shifted = F.arrays_zip(*[F.slice("part", i + 1, length).alias(name) for i, name in enumerate(RUN)])
    each = parts.select("id", "text_md5", "start", F.posexplode(shifted).alias("_at", "_run"))
    return each.select("id", "text_md5", (F.col("start") + F.col("_at")).alias("at"), "_run.*")


def license_spans(documents: DataFrame, wording: Wording, min_similarity: float = 0.8, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """``(id, text_md5, notice, first_word, n_words, similarity)`` for every place of ``wording`` in a text.

    ``notice`` is the place in the list ``wording``, and words count from 0.  A wording of fewer than
    five words must stand there exactly.  Of a longer one, the runs of five words that text and
    wording share must be at least ``min_similarity`` of all they have.  Null and empty texts have no
    rows.  Rows that agree in id and text count as one.
    """
    hashes = F.array(F.xxhash64(*RUN[:NAME_RUN]), F.xxhash64(*RUN))
    hits = (text_runs(documents, id_col, text_col).select("*", F.explode(hashes).alias("hash"))
            .join(F.broadcast(_wording_table(documents.sparkSession, wording, min_similarity)), "hash")
            .filter(F.col("run") == _run(F.col("k"))))
    one_text = ["id", "text_md5", "notice", "k", "runs", "drift"]
    # A diagonal has as many hits as its notice has runs, however long the text is.
    diagonals = hits.groupBy(*one_text, (F.col("at") - F.col("place")).alias("diagonal")).agg(
        F.collect_set("place").alias("places"))
    along = Window.partitionBy("id", "text_md5", "notice").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(along) > F.col("drift")
    merged = (diagonals.withColumn("_apart", F.coalesce(apart, F.lit(True)).cast("int"))
              .withColumn("_span", F.sum("_apart").over(along))
              .groupBy(*one_text, "_span").agg(
                  F.min(F.col("diagonal") + F.array_min("places")).alias("first_word"),
                  F.max(F.col("diagonal") + F.array_max("places")).alias("_last"),
                  F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("_shared")))
    own_runs = F.col("_last") - F.col("first_word") + 1
    similarity = F.col("_shared") / (F.col("runs") + own_runs - F.col("_shared"))
    needed = F.when(F.col("k") == NAME_RUN, 1.0).otherwise(min_similarity)
    return merged.withColumn("similarity", similarity).filter(F.col("similarity") >= needed).select(
        "id", "text_md5", "notice", "first_word", (own_runs + F.col("k") - 1).alias("n_words"), "similarity")


def scan_licenses(documents: DataFrame, names: Wording, notices: Wording, min_similarity: float = 0.8,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id, n_words, n_names, first_word, last_word, name_labels, labels, score``.

    ``n_names`` counts the places of ``names``, which start between ``first_word`` and ``last_word``;
    ``labels`` are those of names and notices.  Labels are sorted and joined by commas.  ``score`` is the
    best similarity found, 0 without any.  Null and empty texts have no words, labels or places.  A
    repeated row gets a row of its own, and an empty table gives none.
    """
    wording = [*names, *notices]
    of = F.element_at(F.array(*[F.lit(label) for label, _ in wording]), F.col("notice") + 1)
    is_name = F.col("notice") < len(names)
    spans = license_spans(documents, wording, min_similarity, id_col, text_col)
    found = spans.groupBy("id", "text_md5").agg(
        F.count_if(is_name).alias("n_names"),
        F.min(F.when(is_name, F.col("first_word"))).alias("first_word"),
        F.max(F.when(is_name, F.col("first_word"))).alias("last_word"),
        F.array_join(F.sort_array(F.collect_set(F.when(is_name, of))), ",").alias("name_labels"),
        F.array_join(F.sort_array(F.collect_set(of)), ",").alias("labels"), F.max("similarity").alias("score"))
    found = found.select(F.col("id").alias("_id"), F.col("text_md5").alias("_md5"), *found.columns[2:])
    text = F.col(text_col).cast("string")
    counted = documents.select(
        F.col(id_col).alias("id"), F.md5(text).alias("_text_md5"),
        F.size(_words(text)).cast("bigint").alias("n_words"))
    # Only ids, checksums and counts move here, so the join is merged at every size.
    joined = counted.join(found.hint("merge"), F.col("id").eqNullSafe(F.col("_id"))
                          & (F.col("_text_md5") == F.col("_md5")), "left")
    return joined.select(
        "id", "n_words", F.coalesce("n_names", F.lit(0)).cast("bigint").alias("n_names"),
        F.col("first_word").cast("bigint"), F.col("last_word").cast("bigint"),
        F.coalesce("name_labels", F.lit("")).alias("name_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))
