"""Licence scan against a plain search for phrases, and on altered notices."""

import random
import re

from brickyard.llm.license_notices import LICENSE_NAMES, LICENSE_NOTICES
from brickyard.llm.license_scan import STRIDE, license_spans, scan_licenses

SCHEMA = "doc_id bigint, text string, notice string, id int"


def words(text):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def places(text):
    """Start and label of every phrase, by looking at each word."""
    own = words(text)
    return sorted((i, label) for label, phrase in LICENSE_NAMES for i in range(len(own))
                  if own[i:i + len(phrase.split())] == phrase.split())


def test_names_are_found_where_a_plain_search_finds_them(spark):
    rng = random.Random(3)
    pool = ["GNU", "general", "Public", "license", "apache", "CC", "by", "mit", "MİT", "é", "the", "cc-by", "7"]
    texts = ["".join(rng.choice(pool) + rng.choice([" ", "\n", ", ", "/"]) for _ in range(rng.randrange(60)))
             for _ in range(400)]
    texts += [None, "", " .", "mit license " * (STRIDE + 3), "x " * (STRIDE - 1) + "MIT License", "apache license"]
    rows = [(i, text, "", 0) for i, text in enumerate(texts)] + [(None, "mit license", "", 0), (5, texts[5], "", 1)]
    got = scan_licenses(spark.createDataFrame(rows, SCHEMA), LICENSE_NAMES, []).collect()
    assert len(got) == len(rows)
    for r in got:
        text = "mit license" if r.id is None else texts[r.id]
        found = places(text)
        starts = [at for at, _ in found]
        labels = ",".join(sorted({label for _, label in found}))
        assert (r.n_words, r.n_names, r.first_word, r.last_word, r.name_labels, r.labels, r.score) == (
            len(words(text)), len(found), min(starts, default=None), max(starts, default=None), labels, labels,
            1.0 if found else 0.0)


def test_altered_notices_are_found_and_other_prose_is_not(spark):
    notice = next(text for _, text in LICENSE_NOTICES if text.startswith("Permission is"))
    own = notice.split()
    changed = " ".join(own[:30] + ["kindly"] + own[30:])
    half = " ".join(own[:len(own) // 2])
    texts = [notice, "Intro. " * 9 + changed + " End.", half, notice + "\n\n" + changed,
             "Permission to enter the site is granted by the owner of the site and free of charge."]
    spans = license_spans(spark.createDataFrame([(i, t, "", 0) for i, t in enumerate(texts)], SCHEMA), LICENSE_NOTICES)
    got = sorted((r.id, r.first_word, r.n_words, round(r.similarity, 2)) for r in spans.collect())
    n = len(words(notice))
    assert [(i, first, length) for i, first, length, _ in got] == [(0, 0, n), (1, 9, n + 1), (3, 0, n), (3, n, n + 1)]
    assert [share == 1 for *_, share in got] == [True, False, True, False] and all(s >= 0.8 for *_, s in got)


def test_empty_table(spark):
    assert scan_licenses(spark.createDataFrame([], SCHEMA), LICENSE_NAMES, LICENSE_NOTICES).collect() == []
