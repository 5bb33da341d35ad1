"""Document quality by hierarchical empirical Bayes.

A logistic model over the make-up of a text (letters, capitals, digits, signs, line and word
lengths, words said twice in a row) gives the evidence of the document alone.  Documents of one site, and of one section
of a site, tend to be alike, so their mean evidence is a prior for each of them.  A section
with few documents says little: its mean is shrunk toward its site's and that toward the mean
of all, by a weight that the spread between sites and between sections decides.

Only texts cross to Python, and only to come back as one number.  Sites are grouped by Spark,
and the table of sections is broadcast only where Spark finds it small.
"""

from __future__ import annotations

import math
import operator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brickyard.llm.frames import in_small_batches, unused
from brickyard.session import materialize


def _kinds() -> np.ndarray:
    """Which of eight kinds each byte is: small, capital, digit, blank, line end, stop, other
    sign, part of a letter beyond ASCII."""
    kinds = np.full(256, 6)
    kinds[ord("a"):ord("z") + 1], kinds[ord("A"):ord("Z") + 1] = 0, 1
    kinds[ord("0"):ord("9") + 1], kinds[128:] = 2, 7
    kinds[[0x20, 0x09]], kinds[[0x0A, 0x0B, 0x0C, 0x0D]], kinds[[ord("."), ord(",")]] = 3, 4, 5
    return kinds


_KINDS = np.eye(8)[_kinds()]
FEATURES = 13


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` numbers per text; a null text counts as empty."""
    texts = texts.cast(pa.large_string())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    seen, again = np.zeros((len(texts), 256)), np.zeros(len(texts))
    for i, (start, end) in enumerate(zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)):
        seen[i] = np.bincount(data[start:end], minlength=256)
        words = data[start:end].tobytes().split()
        again[i] = sum(map(operator.eq, words, words[1:])) / max(1, len(words))
    counts = seen @ _KINDS
    length = counts.sum(1, keepdims=True)
    share = counts / np.maximum(length, 1)
    words, lines = counts[:, 3:5].sum(1) + 1, counts[:, 4] + 1
    return np.column_stack([share, np.log1p(length), np.log(np.maximum(length[:, 0], 1) / words),
                            np.log(words / lines), np.sqrt(share[:, 6]), again])


def fit_logistic(rows: np.ndarray, good: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Weights of the features and, last, the constant, by Newton's method on standardised
    features.  Without both classes the features say nothing and weigh zero."""
    if len(np.unique(good)) < 2:
        return np.append(np.zeros(FEATURES), 0.0 if not len(good) else 2.0 * good[0] - 1.0)
    middle, spread = rows.mean(0), rows.std(0) + 1e-9
    x = np.column_stack([(rows - middle) / spread, np.ones(len(rows))])
    ridge = np.diag(np.append(np.full(FEATURES, penalty), 1e-6))
    w = np.zeros(FEATURES + 1)
    for _ in range(25):
        chance = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve(x.T @ (x * (chance * (1 - chance))[:, None]) + ridge,
                               x.T @ (good - chance) - ridge @ w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return np.append(w[:-1] / spread, w[-1] - (w[:-1] * middle / spread).sum())


def learn_quality(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                  text_col: str = "text", label_col: str = "quality",
                  sample_rows: int = 20_000) -> np.ndarray:
    """Model weights from labelled documents: the ``sample_rows`` whose ids hash lowest.

    Labels other than 0 and 1 are ignored, as are labels without a document.
    """
    @F.arrow_udf("array<double>")
    def features(text: pa.Array) -> pa.Array:
        return pa.array(list(text_features(text)), pa.list_(pa.float64()))

    known = labels.filter(F.col(label_col).isin(0, 1)).select(
        F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("good"))
    known = materialize(known.orderBy(F.xxhash64("id"), "id", "good").limit(sample_rows), "labels")
    texts = in_small_batches(documents).select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    # Bounded by sample_rows, so its texts are read once and only their features leave.
    sample = texts.join(known, "id").select(features("text").alias("x"), "good").collect()
    rows = np.array([r["x"] for r in sample]).reshape(-1, FEATURES)
    return fit_logistic(rows, np.array([r["good"] for r in sample]))


def _logit(p: Column) -> Column:
    return F.log(p / (1 - p))


def _pull(means: DataFrame, toward: str) -> float:
    """How many documents the mean above a group is worth: the spread inside groups over the
    spread between them beyond chance (method of moments)."""
    row = means.agg(F.sum("n"), F.count(F.lit(1)), F.sum(F.col("n") * (F.col("mean") - F.col(toward)) ** 2),
                    F.sum("inside")).first()
    total, groups, between, inside = (float(x or 0) for x in row)
    if groups < 2 or total <= groups:
        return 1.0
    inside /= total - groups
    spread = max((between - (groups - 1) * inside) / total, inside / 1e6, 1e-12)
    return inside / spread


def judge_quality(documents: DataFrame, weights: np.ndarray, site: Column, section: Column,
                  text_col: str = "text", least: float = 0.5) -> DataFrame:
    """``documents`` with ``evidence`` (the text's own chance to be good), ``prior`` (of its
    section), ``quality`` (both together) and ``kept`` (``quality >= least``) added.

    An empty or null text is judged like any other, by its features.  Documents without a
    site, or without a section, form one of their own.  Repeated rows are judged alike.  The
    added names get an underscore where ``documents`` has them already.
    """
    bias = float(weights[-1])

    @F.arrow_udf("double")
    def evidence(text: pa.Array) -> pa.Array:
        return pa.array(1 / (1 + np.exp(-np.clip(text_features(text) @ weights[:-1] + bias, -12, 12))))

    own = evidence(F.col(text_col).cast("string"))
    site, section = site.cast("string"), section.cast("string")
    scored = in_small_batches(documents).select(site.alias("site"), section.alias("section"), own.alias("p"))
    sections = materialize(scored.groupBy("site", "section").agg(
        F.count(F.lit(1)).alias("n"), F.sum("p").alias("sum"), F.sum(F.col("p") ** 2).alias("squares")),
        "sections")
    everything = sections.agg(F.sum("n"), F.sum("sum")).first()
    middle = everything[1] / everything[0] if everything[0] else 0.5
    inside = F.col("squares") - F.col("sum") ** 2 / F.col("n")
    sites = (sections.groupBy("site").agg(*[F.sum(c).alias(c) for c in ("n", "sum", "squares")])
             .withColumn("mean", F.col("sum") / F.col("n")).withColumn("inside", inside)
             .withColumn("above", F.lit(middle)))
    pull = _pull(sites, "above")
    sites = sites.select(F.col("site").alias("of"),
                         ((F.col("sum") + pull * middle) / (F.col("n") + pull)).alias("above"))
    sections = (sections.join(sites, F.col("site").eqNullSafe(F.col("of")))
                .withColumn("mean", F.col("sum") / F.col("n")).withColumn("inside", inside))
    pull = _pull(sections, "above")
    at, under, prior = (unused(documents, c) for c in ("_site", "_section", "prior"))
    priors = materialize(sections.select(
        F.col("site").alias(at), F.col("section").alias(under),
        ((F.col("sum") + pull * F.col("above")) / (F.col("n") + pull)).alias(prior)), "priors")
    found, quality, kept = (unused(documents, c) for c in ("evidence", "quality", "kept"))
    together = 1 / (1 + F.exp(-(_logit(F.col(found)) + _logit(F.col(prior)) - math.log(middle / (1 - middle)))))
    return (documents.withColumn(found, own)
            .join(priors, site.eqNullSafe(F.col(at)) & section.eqNullSafe(F.col(under)), "left")
            .drop(at, under).withColumn(quality, together)
            .withColumn(kept, F.col(quality) >= least))
