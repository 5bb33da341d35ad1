"""Personal data in texts: fixed forms, and identifiers found by bootstrapped patterns.

E-mail addresses, IP addresses, card numbers and telephone numbers are found by their form.
They are also the seeds that teach how such data is announced: the one, two and three words
before a seed are lexical patterns of its kind.  On the graph of patterns and the instances
that follow them, a pattern is believed as far as its instances are, and an unseen instance as
far as the best pattern before it.  Words that announce anything else as well score low; what a
believed pattern announces is marked even if its form is unknown.

``find_mentions`` lists all identifiers with the words before them, ``learn_patterns`` scores
the patterns, and ``announced_spans`` joins both.  Patterns and instances stay in Spark tables,
however many there are.
"""

from __future__ import annotations

import hashlib
import re
import string
import zlib
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brickyard.llm.frames import in_small_batches, unused
from brickyard.session import materialize

KINDS = ("email", "ip", "card", "phone")

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset(string.ascii_letters + string.digits + "._%+-")
# A run of digits that no point follows fails as a whole, so no later start in it is tried.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_REST_OF_WORD = re.compile(r"[0-9@]\S*")
_DIGIT_GROUP = re.compile(r"[+(]*[0-9][0-9()./-]*")
_MORE_GROUPS = re.compile(r"(?:\x20\(?[0-9][0-9()./-]*+(?=[\s,;:!?]|\Z))++")
_FEWEST_DIGITS, _MOST_DIGITS = 5, 20
_WORDS_BEFORE = 3
# Bits of the filter that tells which words may be a pattern: 256 bitmaps of 32768 bits, 1 MB.
_FILTER_BITS = 1 << 23
SPANS = "array<struct<start:int,kind:int,end:int>>"


class Span(NamedTuple):
    start: int
    order: int
    end: int

    @property
    def kind(self) -> str:
        return KINDS[self.order]


def _digits(text: str) -> str:
    return "".join(_DIGIT.findall(text))


def _luhn(digits: str) -> bool:
    total = 0
    for i, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + i % 2)
        total += value - 9 if value > 9 else value
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    # Only at signs are looked for; the local part is the run of its characters before one.
    floor = 0
    for domain in _DOMAIN.finditer(text):
        start = domain.start()
        while start > floor and text[start - 1] in _LOCAL:
            start -= 1
        if start < domain.start():
            yield start, domain.end()
            floor = domain.end()


def base_spans(text: str) -> list[Span]:
    """The data of fixed form, by start and then kind: per kind the leftmost matches that do
    not overlap, of which those with impossible numbers are dropped."""
    found = []
    if "@" in text:
        found += [Span(a, 0, b) for a, b in _emails(text)]
    if _DIGIT.search(text):
        found += [Span(m.start(), 1, m.end()) for m in _IP.finditer(text)
                  if all(len(x.lstrip("0")) <= 3 and int(x) <= 255 for x in m[0].split("."))]
        for m in _CARD.finditer(text):
            if m.end() - m.start() >= 12 and 12 <= len(digits := _digits(m[0])) <= 19 and _luhn(digits):
                found.append(Span(m.start(), 2, m.end()))
        if "+" in text:
            found += [Span(m.start(), 3, m.end()) for m in _PHONE.finditer(text)
                      if 9 <= len(_digits(m[0])) <= 15]
    return sorted(found)


def _patterns_before(text: str, start: int) -> list[str]:
    """The last word, two words and three words before ``start`` in small letters, as far as the
    text has them and white space parts them from ``start``."""
    if not text[start - 1:start].isspace():
        return []
    reach = 64
    while len(words := text[max(0, start - reach):start].split()) <= _WORDS_BEFORE and reach < start:
        reach *= 2
    words = [word.lower() for word in words[-_WORDS_BEFORE:]]
    return [" ".join(words[-n:]) for n in range(1, len(words) + 1)]


def _unseen(text: str, known: list[Span]) -> Iterator[tuple[int, int]]:
    """Start and end of what may be an identifier and touches no known span: a word with an at
    sign or at least five digits, or such digits in groups, as in ``(555) 123-4567``.  More than
    20 digits in groups are a list of numbers, whose words are taken one by one."""
    floor = at = listed = 0
    for rest in _REST_OF_WORD.finditer(text):
        start, end = rest.span()
        if start < floor:
            continue
        while start > floor and not text[start - 1].isspace():
            start -= 1
        digits = len(_DIGIT.findall(rest[0]))
        if end > listed and _DIGIT_GROUP.fullmatch(text, start, end) and (more := _MORE_GROUPS.match(text, end)):
            both = digits + len(_DIGIT.findall(more[0]))
            if both <= _MOST_DIGITS:
                end, digits = more.end(), both
            else:
                listed = more.end()
        floor = end
        if "@" not in rest[0] and digits < _FEWEST_DIGITS:
            continue
        while text[end - 1] in ".,;:!?":
            end -= 1
        while at < len(known) and known[at].end <= start:
            at += 1
        if not any(s.start < end and s.end > start for s in known[at:at + 2 * len(KINDS)]):
            yield start, end


def _texts(documents: DataFrame, text_col: str) -> DataFrame:
    return in_small_batches(documents).select(F.col(text_col).cast("string").alias("text")).filter("text is not null")


def _text_key(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def find_mentions(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """Every identifier that words announce, once per distinct text and with the number ``n`` of
    rows that hold this text: ``text_key`` (SHA-256 of the text), ``start, end``, ``kind`` (position
    in ``KINDS``, null if its form is unknown), ``instance`` and ``patterns``, the words before it.

    Null and empty texts have none; an empty table gives no rows.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text").to_pylist():
                known = base_spans(text)
                spans = [(s.start, s.end, s.order) for s in known] + [(*s, None) for s in _unseen(text, known)]
                key = _text_key(text) if spans else None
                rows += [(key, a, b, kind, text[a:b], before) for a, b, kind in spans
                         if (before := _patterns_before(text, a))]
            yield pa.RecordBatch.from_arrays(
                [pa.array([row[i] for row in rows], type_) for i, type_ in enumerate(types)], names)

    names = ["text_key", "start", "end", "kind", "instance", "patterns"]
    types = [pa.string(), pa.int32(), pa.int32(), pa.int32(), pa.string(), pa.list_(pa.string())]
    found = _texts(documents, text_col).mapInArrow(
        search, "text_key string, start int, end int, kind int, instance string, patterns array<string>")
    return materialize(found.groupBy(*names).agg(F.count(F.lit(1)).alias("n")), "mentions")


def _count_said(texts: DataFrame, patterns: DataFrame) -> DataFrame:
    """``(pattern, said)``: how often the texts hold each pattern, whatever follows.

    A bit filter of fixed size goes to the tasks instead of the patterns, so that few other words
    are counted; the join with the patterns drops those.
    """
    place = F.crc32("pattern") % _FILTER_BITS
    maps = (patterns.select(F.shiftright(place, 15).alias("part"), (place % 32768).alias("bit"))
            .groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits")).collect())
    parts = {row["part"]: bytes(row["bits"]) for row in maps}
    bits = b"".join(parts.get(i, bytes(4096)) for i in range(_FILTER_BITS >> 15))

    def may_be_pattern(words: str) -> bool:
        at = zlib.crc32(words.encode()) % _FILTER_BITS
        return bool(bits[at >> 3] >> (at & 7) & 1)

    class Listed(dict):
        def __missing__(self, word: str) -> bool:
            self[word] = found = may_be_pattern(word)
            return found

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            listed, said = Listed(), Counter()
            for text in batch.column("text").to_pylist():
                words = text.lower().split()
                # The last words of a pattern are a pattern too, so longer ones end where shorter do.
                ends = [i for i, word in enumerate(words) if listed[word]]
                said.update([words[i] for i in ends])
                for size in range(2, _WORDS_BEFORE + 1):
                    runs = [(i, " ".join(words[i - size + 1:i + 1])) for i in ends if i >= size - 1]
                    runs = [(i, run) for i, run in runs if may_be_pattern(run)]
                    said.update([run for _, run in runs])
                    ends = [i for i, _ in runs]
            yield pa.record_batch({"pattern": pa.array(list(said), pa.string()),
                                   "said": pa.array(list(said.values()), pa.int64())})

    counted = texts.mapInArrow(count, "pattern string, said bigint").groupBy("pattern").agg(F.sum("said").alias("said"))
    return counted.join(patterns.select("pattern").distinct(), "pattern", "left_semi")


def learn_patterns(documents: DataFrame, mentions: DataFrame, text_col: str = "text", min_seeds: int = 3,
                   min_score: float = 0.5, passes: int = 4) -> DataFrame:
    """One row ``(pattern, kind, score)`` per run of words that announces personal data.

    ``mentions`` are those of ``documents``.  A pattern needs ``min_seeds`` different seeds of its
    kind and a score of ``min_score``: the share of its places in the texts that a seed or a
    believed instance follows.  Without seeds, as in an empty table, there are none.
    """
    placed = mentions.select("kind", "instance", "n", F.explode("patterns").alias("pattern"))
    seeds = (placed.filter("kind is not null").groupBy("kind", "pattern", "instance").agg(F.sum("n").alias("n"))
             .groupBy("kind", "pattern").agg(F.count(F.lit(1)).alias("seeds"), F.sum("n").alias("sure"))
             .filter(F.col("seeds") >= min_seeds).drop("seeds"))
    seeds = materialize(seeds, "seeds")
    said = _count_said(_texts(documents, text_col), seeds)
    patterns = materialize(seeds.join(said, "pattern"), "patterns")
    unsure = materialize(placed.filter("kind is null").groupBy("pattern", "instance").agg(F.sum("n").alias("n")),
                         "instances")
    edges = materialize(unsure.join(patterns.select("kind", "pattern"), "pattern"), "edges")
    share = F.least(F.lit(1.0), (F.col("sure") + F.coalesce("gained", F.lit(0.0))) / F.col("said"))
    score = patterns.withColumn("gained", F.lit(0.0)).withColumn("score", share)
    for _ in range(passes if edges.take(1) else 0):
        believed = materialize(edges.join(score.select("kind", "pattern", "score"), ["kind", "pattern"])
                               .groupBy("kind", "instance").agg(F.max("score").alias("belief")), "beliefs")
        gained = (edges.join(believed, ["kind", "instance"]).groupBy("kind", "pattern")
                  .agg(F.sum(F.col("n") * F.col("belief")).alias("gained")))
        score = materialize(patterns.join(gained, ["kind", "pattern"], "left").withColumn("score", share), "scores")
    best = F.max(F.struct("score", "sure", (-F.col("kind")).alias("kind")))
    return materialize(score.filter(F.col("score") >= min_score).groupBy("pattern").agg(best.alias("best"))
                       .select("pattern", (-F.col("best.kind")).alias("kind"), "best.score"), "believed")


def announced_spans(mentions: DataFrame, patterns: DataFrame) -> DataFrame:
    """``(text_key, announced)``: per distinct text, the spans of unknown form that a pattern
    announces, each with the kind of its best and then longest pattern."""
    best = F.max(F.struct("score", F.length("pattern").alias("length"), "pattern", "kind")).getField("kind")
    spans = (mentions.filter("kind is null").select("text_key", "start", "end", F.explode("patterns").alias("pattern"))
             .join(patterns, "pattern").groupBy("text_key", "start", "end").agg(best.alias("kind")))
    return materialize(spans.groupBy("text_key").agg(
        F.collect_list(F.struct("start", "kind", "end")).alias("announced")), "announced")


def learn_spans(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """``announced_spans`` of ``documents`` by the patterns that they teach themselves."""
    mentions = find_mentions(documents, text_col)
    return announced_spans(mentions, learn_patterns(documents, mentions, text_col))


def find_personal_data(documents: DataFrame, announced: DataFrame, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """One row per document: ``id``, the number of spans of fixed form by kind (``n_email,
    n_ip, n_card, n_phone``), ``base_sha256`` of their list, and ``spans``, the list of all,
    those of ``announced`` included.

    A list names ``kind:start:end`` by start and then kind, joined by commas; positions are
    code points, ``end`` exclusive.  A null text is empty and has no spans.  Repeated rows and
    rows without an id are searched like any other; an empty table gives no rows.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [x or "" for x in batch.column("text").to_pylist()]
            base = [base_spans(text) for text in texts]
            out = {"id": batch.column("id"), "text_key": pa.array(map(_text_key, texts), pa.string())}
            for order, kind in enumerate(KINDS):
                out[f"n_{kind}"] = pa.array([sum(s.order == order for s in b) for b in base], pa.int64())
            lists = [",".join(f"{s.kind}:{s.start}:{s.end}" for s in b) for b in base]
            out["base_sha256"] = pa.array(map(_text_key, lists), pa.string())
            out["base"] = pa.array([[{"start": s.start, "kind": s.order, "end": s.end} for s in b] for b in base],
                                   pa.list_(pa.struct({"start": pa.int32(), "kind": pa.int32(), "end": pa.int32()})))
            yield pa.record_batch(out)

    counts = [f"n_{kind}" for kind in KINDS]
    found = in_small_batches(documents).select(
        F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        search, f"id bigint, text_key string, {', '.join(f'{n} bigint' for n in counts)}, base_sha256 string, "
                f"base {SPANS}")
    kinds = F.array(*map(F.lit, KINDS))
    spans = F.array_sort(F.concat("base", F.coalesce("announced", F.array().cast(SPANS))))
    named = F.transform(spans, lambda s: F.concat_ws(":", kinds[s["kind"]], s["start"], s["end"]))
    return found.join(announced, "text_key", "left").select(
        "id", *counts, "base_sha256", F.array_join(named, ",").alias("spans"))


def hide_personal_data(documents: DataFrame, announced: DataFrame, text_col: str = "text") -> DataFrame:
    """``documents`` with every span in the text replaced by its kind in angle brackets, those of
    ``announced`` included.

    Spans that overlap are replaced as one, by the kind of the first.  A null text stays null.
    """
    def hide(text: str | None, more: list[dict] | None) -> str | None:
        spans = base_spans(text) if text else []
        if more:
            spans = sorted(spans + [Span(s["start"], s["kind"], s["end"]) for s in more])
        parts, at = [], 0
        for span in spans:
            if span.start >= at:
                parts += [text[at:span.start], f"<{span.kind}>"]
            at = max(at, span.end)
        return "".join(parts) + text[at:] if parts else text

    @F.arrow_udf("string")
    def hidden(texts: pa.Array, more: pa.Array) -> pa.Array:
        return pa.array(map(hide, texts.to_pylist(), more.to_pylist()), pa.string())

    key, spans = unused(documents, "_text_key"), unused(documents, "_announced")
    text = F.col(text_col).cast("string")
    marked = in_small_batches(documents).join(
        announced.select(F.col("text_key").alias(key), F.col("announced").alias(spans)), F.sha2(text, 256) == F.col(key), "left")
    return marked.withColumn(text_col, hidden(text, F.col(spans))).select(*documents.columns)
