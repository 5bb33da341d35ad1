"""Packing tokenised documents into sequences of one length, by harmonic classes.

A document that is as long as a sequence fills whole sequences first.  What is left of
length ``r`` belongs to the class of its reciprocal, ``k = capacity // r``: any ``k`` members
of a class fit one sequence, so a sequence of the class is complete at its ``k``-th member
and no search for a fitting one is needed.  The gap behind them is smaller than any member of
the class; the head of the next document fills it, so only that one is cut.

Every partition packs its own documents and shares nothing.  At its end the classes that are
still open are joined, which leaves at most one sequence that is not full.  Sequences follow
the order of the rows, so a lost partition that Spark reads again gives the same ones.
"""

from __future__ import annotations

import base64
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brickyard.llm.frames import in_small_batches

#: How byte-level BPE of this vocabulary cuts a text before it merges.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
END_OF_TEXT = "<|endoftext|>"

PIECES = ("doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
          "sequence_id bigint, offset bigint")


#: Every text is one piece to merge.
WHOLE = r"[\s\S]+"
#: White space that is too long for ``PATTERN``, which looks ahead from each of its characters.
_LONG_SPACE = re.compile(r"[^\S\x1C-\x1F]{10000,}")


@lru_cache(maxsize=4)
def load_encoding(ranks_path: str, pattern: str = PATTERN) -> tiktoken.Encoding:
    """The byte-level BPE vocabulary of a file with one base64 token and its rank per line."""
    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks,
                             special_tokens={END_OF_TEXT: len(ranks)})


def token_ids(text: str, ranks_path: str) -> np.ndarray:
    """The token ids of a text.  Very long white space is cut by hand as ``PATTERN`` would: all of it but
    the last character, which belongs to what follows, is one piece."""
    encoding, found, at = load_encoding(ranks_path), [], 0
    for space in _LONG_SPACE.finditer(text):
        ends = space.end() == len(text) or text.startswith(END_OF_TEXT, space.end())
        end = space.end() if ends else space.end() - 1
        found += [encoding.encode_to_numpy(text[at:space.start()], allowed_special="all"),
                  load_encoding(ranks_path, WHOLE).encode_to_numpy(text[space.start():end])]
        at = end
    return np.concatenate([*found, encoding.encode_to_numpy(text[at:], allowed_special="all")])


class Packer:
    """Packs documents in the order they come; ``take`` returns the finished pieces."""

    def __init__(self, capacity: int, first_sequence: int = 0):
        self.capacity, self.sequence = capacity, first_sequence
        self.classes: dict[int, list[tuple]] = defaultdict(list)
        self.gaps: list[tuple[int, int]] = []
        self.pieces: list[tuple] = []

    def _new(self) -> int:
        self.sequence += 1
        return self.sequence - 1

    def _put(self, doc, total: int, start: int, ids: np.ndarray, sequence: int, offset: int) -> None:
        self.pieces.append((doc, start, len(ids), zlib.crc32(ids.tobytes()), total, sequence, offset))
        if offset + len(ids) < self.capacity:
            self.gaps.append((sequence, offset + len(ids)))

    def _fill_gaps(self, doc, total: int, start: int, ids: np.ndarray) -> tuple[int, np.ndarray]:
        while self.gaps and len(ids):
            sequence, offset = self.gaps.pop()
            room = self.capacity - offset
            self._put(doc, total, start, ids[:room], sequence, offset)
            start, ids = start + min(room, len(ids)), ids[room:]
        return start, ids

    def add(self, doc, ids: np.ndarray) -> None:
        total = len(ids)
        start, ids = self._fill_gaps(doc, total, 0, ids)
        while len(ids) >= self.capacity:
            self._put(doc, total, start, ids[:self.capacity], self._new(), 0)
            start, ids = start + self.capacity, ids[self.capacity:]
        if len(ids):
            kind = self.capacity // len(ids)
            members = self.classes[kind]
            members.append((doc, total, start, ids.copy()))
            if len(members) == kind:
                self._close(self.classes.pop(kind))

    def _close(self, members: list[tuple]) -> None:
        sequence, offset, open_gaps = self._new(), 0, len(self.gaps)
        for doc, total, start, ids in members:
            self._put(doc, total, start, ids, sequence, offset)
            offset += len(ids)
        self.gaps = self.gaps[:open_gaps] + [(sequence, offset)] * (offset < self.capacity)

    def finish(self) -> None:
        """Join what the open classes hold; only the last sequence can stay short."""
        for kind in sorted(self.classes):
            for doc, total, start, ids in self.classes[kind]:
                start, ids = self._fill_gaps(doc, total, start, ids)
                if len(ids):
                    self._put(doc, total, start, ids, self._new(), 0)
        self.classes.clear()

    def take(self) -> pa.RecordBatch:
        columns = list(zip(*self.pieces, strict=True)) or [[]] * 7
        self.pieces = []
        names = [field.split()[0] for field in PIECES.split(", ")]
        return pa.record_batch({n: pa.array(c, pa.int64()) for n, c in zip(names, columns, strict=True)})


def pack_documents(documents: DataFrame, ranks_path: str, capacity: int = 1024, end_id: int = 0,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of a document: ``doc_id, start, length, ids_crc32, doc_tokens,
    sequence_id, offset``.

    A document is its token ids and then ``end_id``; every id lies in exactly one piece.
    ``start`` counts the document's ids before the piece, ``offset`` those before it in its
    sequence, where pieces lie without gaps.  ``ids_crc32`` is the checksum of the piece's ids
    as little-endian unsigned 32-bit numbers.  A null or empty text is ``end_id`` alone.  A
    repeated row is packed again, a row without an id keeps the null.  An empty table gives no
    rows.  Every executor reads the vocabulary from ``ranks_path``.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(capacity, TaskContext.get().partitionId() << 33)
        for batch in batches:
            for doc, text in zip(batch.column("id").to_pylist(), batch.column("text"), strict=True):
                ids = token_ids(text.as_py() or "", ranks_path)
                packer.add(doc, np.append(ids, end_id).astype("<u4"))
            yield packer.take()
        packer.finish()
        yield packer.take()

    texts = in_small_batches(documents).select(F.col(id_col).cast("bigint").alias("id"),
                             F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(pack, PIECES)
