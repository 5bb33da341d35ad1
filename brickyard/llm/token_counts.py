"""Token counts of a unigram vocabulary by dynamic programming on a trie.

A word's tokens are the pieces with the largest sum of scores that spell it.  The forward
score of a prefix depends on the prefix alone, so words that begin alike share it: distinct
words enter a trie, each new node is scored once from its ancestors, and the node where a word
ends holds the word's count.  Letters beyond the ``max_depth``-th get no nodes, as hardly any words
share them: the scores of as many prefixes as the longest piece has letters are enough to go on.  Every task keeps a trie of its own across the texts it reads,
emptied when it has ``max_nodes`` nodes, and the counts of the words it has met, emptied at
``max_words``.  Either is only computed anew after that; nothing is shuffled.

Vocabulary files of byte-pair pieces hold ranks, not probabilities.  By Zipf's law a piece's
log probability falls with the logarithm of its rank, which is the score used here.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brickyard.llm.frames import in_small_batches

#: Stands for the blank before a word.
SPACE = "▁"


@lru_cache(maxsize=2)
def piece_scores(model_path: str) -> dict[str, float]:
    """Zipf log probabilities of the text pieces of a SentencePiece model file."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    return {piece: -math.log(rank) for rank, piece in enumerate(pieces, 2)}


class PieceTrie:
    """Forward scores by prefix.  ``count`` gives the tokens of a word.

    ``lengths`` holds how long the pieces with an ending of two letters are, so that a node
    looks up only spans that may be pieces.
    """

    def __init__(self, scores: dict[str, float], max_nodes: int = 300_000, max_words: int = 600_000,
                 max_depth: int = 100):
        self.scores, self.max_nodes, self.max_words, self.max_depth = scores, max_nodes, max_words, max_depth
        self.longest = max(map(len, scores), default=1)
        lengths = defaultdict(lambda: {1})
        for piece in scores:
            lengths[piece[-2:]].add(len(piece))
        self.lengths = {ending: tuple(found) for ending, found in lengths.items()}
        self.unknown = min(scores.values(), default=0.0) - 10
        self.root, self.nodes, self.counts = (0.0, 0, {}), 1, {}

    def count(self, word: bytes) -> int:
        """Tokens of a word in UTF-8."""
        found = self.counts.get(word)
        if found is None:
            if self.nodes > self.max_nodes:
                self.root, self.nodes = (0.0, 0, {}), 1
            if len(self.counts) >= self.max_words:
                self.counts.clear()
            found = self._insert(SPACE + word.decode("utf-8", "replace"))
            if len(word) <= self.max_depth:
                self.counts[word] = found
        return found

    def _insert(self, text: str) -> int:
        node = self.root
        path = [node]
        for end, letter in enumerate(text, 1):
            below = node[2]
            node = below.get(letter)
            if node is None:
                node = self._score(text, end, path)
                if end <= self.max_depth:
                    below[letter] = node
                    self.nodes += 1
            path.append(node)
            if len(path) > 2 * self.longest + self.max_depth:
                del path[:-self.longest]
        return node[1]

    def _score(self, text: str, end: int, path: list) -> tuple[float, int, dict]:
        """The best way to spell ``text[:end]``: the larger score, then the fewer tokens.  A
        letter that no piece holds falls back to one token for each of its bytes.  ``path`` ends with the node before."""
        letter, before = len(text[end - 1].encode("utf-8", "replace")), path[-1]
        best, tokens = before[0] + letter * self.unknown, before[1] + letter
        for length in self.lengths.get(text[max(0, end - 2):end], (1,)):
            start = end - length
            score = self.scores.get(text[start:end]) if start >= 0 else None
            if score is not None:
                score += path[-length][0]
                if score > best or score == best and path[-length][1] + 1 < tokens:
                    best, tokens = score, path[-length][1] + 1
        return best, tokens, {}


def count_tokens(documents: DataFrame, model_path: str, id_col: str = "doc_id",
                 text_col: str = "text", max_nodes: int = 300_000) -> DataFrame:
    """``(id, n_words, n_tokens)`` of every row.

    Words are separated by ASCII white space.  A null or blank text has none of either.
    Repeated rows and rows without an id are counted like any other; an empty table gives no
    rows.  Every executor reads the vocabulary from ``model_path``.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = PieceTrie(piece_scores(model_path), max_nodes)
        for batch in batches:
            words, tokens = [], []
            for text in batch.column("text").cast(pa.large_binary()):
                seen = Counter((text.as_py() or b"").split())
                words.append(seen.total())
                tokens.append(sum(n * trie.count(word) for word, n in seen.items()))
            yield pa.record_batch({"id": batch.column("id"), "n_words": pa.array(words, pa.int64()),
                                   "n_tokens": pa.array(tokens, pa.int64())})

    texts = in_small_batches(documents).select(F.col(id_col).cast("bigint").alias("id"),
                             F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(count, "id bigint, n_words bigint, n_tokens bigint")
