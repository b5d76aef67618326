"""Token counts under a unigram tokenizer, without building the tokens.

A unigram tokenizer splits each word into the pieces with the highest total
score.  The best split of a prefix is the same for every word that starts with
it, so the distinct words go into a trie and the forward scores are computed
once per trie node; where a word ends, its token count is stored.

The pieces come from a SentencePiece model file.  Their order there is their
order by frequency, so the r-th piece gets the score -log(r), less a constant
that makes the probabilities add up to 1.  Words are separated by the characters
``[\\x20\\x09-\\x0D]`` and start with the word mark.  A character that no piece
covers costs one token per UTF-8 byte.  A null, empty or blank text has 0 tokens.
"""

from __future__ import annotations

import math
import os
from functools import lru_cache

import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.session import read_table

# File in TOKENIZER_DIR used when no path is given.
DEFAULT_PIECES = "piece_bpe_32k.model"

WORD_MARK = "▁"

# Words and trie nodes a worker keeps before it starts over, about 150 MB.
MAX_WORDS = 300_000
MAX_NODES = 400_000

# Prefixes longer than this are not shared, so one endless word can't fill the trie.
MAX_SHARED_LENGTH = 64


def read_piece_scores(path: str) -> dict[str, float]:
    """Piece to log-probability; control and byte pieces are left out."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [
        model.id_to_piece(i)
        for i in range(model.get_piece_size())
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
    ]
    total = math.log(sum(1 / r for r in range(1, len(pieces) + 1)))
    return {piece: -math.log(r) - total for r, piece in enumerate(pieces, 1)}


class WordTokenCounts(dict):
    """Token count of each word (as UTF-8 bytes); missing words go through the trie.

    The trie's nodes are numbers: ``children`` maps a node and a character, as
    one integer, to the next node; ``scores`` and ``tokens`` hold each node's
    best score and the tokens of that split.  Of two splits with equal scores
    the one with fewer tokens counts.
    """

    def __init__(self, pieces: dict[str, float]):
        super().__init__()
        self.pieces = pieces
        # Lengths of the pieces that end in the same three characters, to look up only those.
        self.lengths: dict[str, tuple[int, ...]] = {}
        for piece in pieces:
            if len(piece) > 2:
                known = self.lengths.get(piece[-3:], (1, 2))
                self.lengths[piece[-3:]] = tuple(sorted({*known, len(piece)}))
        # So low that bytes are used only where no piece fits.
        self.byte_score = 100 * min(pieces.values(), default=-1.0)
        self.start_over()

    def start_over(self) -> None:
        self.clear()
        self.children: dict[int, int] = {}
        self.scores, self.tokens = [0.0], [0]

    def __missing__(self, word: bytes) -> int:
        text = WORD_MARK + word.decode()
        children, scores, tokens = self.children, self.scores, self.tokens
        node, path = 0, [0]
        for end, character in enumerate(text, 1):
            edge = node << 21 | ord(character)
            node = children.get(edge, 0)
            if not node:
                node = len(scores)
                score, count = self.best_split(text, end, path)
                scores.append(score)
                tokens.append(count)
                if end <= MAX_SHARED_LENGTH:
                    children[edge] = node
            path.append(node)
        self[word] = tokens[node]
        return tokens[node]

    def best_split(self, text: str, end: int, path: list[int]) -> tuple[float, int]:
        """Score and token count of the best split of ``text[:end]``; ``path`` has the nodes of all shorter prefixes."""
        pieces, scores, tokens = self.pieces, self.scores, self.tokens
        best, count = None, 0
        for length in self.lengths.get(text[max(0, end - 3) : end], (1, 2)):
            if length <= end and (own := pieces.get(text[end - length : end])) is not None:
                node = path[-length]
                score = scores[node] + own
                if best is None or score > best or score == best and tokens[node] + 1 < count:
                    best, count = score, tokens[node] + 1
        if best is None:
            width = len(text[end - 1].encode())
            return scores[path[-1]] + width * self.byte_score, tokens[path[-1]] + width
        return best, count

    def count(self, text: str | None) -> int:
        if len(self) > MAX_WORDS or len(self.scores) > MAX_NODES:
            self.start_over()
        return sum(map(self.__getitem__, (text or "").encode().split()))


@lru_cache(maxsize=2)
def word_counts(path: str | None = None) -> WordTokenCounts:
    """The worker's trie for the model file at ``path``, kept between tasks."""
    return WordTokenCounts(read_piece_scores(path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_PIECES)))


def token_count(text: Column, path: str | None = None) -> Column:
    """How many tokens the unigram tokenizer makes of ``text``."""

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        own = word_counts(path)
        return pd.Series([own.count(t) for t in texts], dtype="int64")

    return count(text)


def token_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens per document, to plan training mixes before anything is encoded."""
    docs = read_table(spark, data_dir, "documents")
    return docs.select("doc_id", token_count(F.col("text")).alias("n_tokens"))
