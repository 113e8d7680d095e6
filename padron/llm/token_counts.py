"""Number of tokens of each text under a unigram vocabulary.

A word is segmented into the pieces with the highest total score.  The best
score of a prefix does not depend on what follows, so words that begin alike
share the work: distinct words are inserted into a trie, every node computes
its forward score once from the nodes above it, and the node where a word ends
holds the word's number of tokens.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from padron.llm.storage import bound_batches

SPACE = "▁"  # stands for the white space before a word
MOST_NODES = 800_000  # a task starts a new trie beyond this
SHARED = 64  # letters of a word that the trie holds; what follows in longer words is counted without it


def piece_scores(path: str) -> dict[str, float]:
    """Log-probabilities of the pieces of a SentencePiece file, by Zipf's law over their order.

    The file's own scores only rank its pieces, so a piece of rank r gets a
    probability in proportion to 1 / (r + 2.7).
    """
    model = SentencePieceProcessor(model_file=path)
    ids = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    pieces = [model.id_to_piece(i) for i in sorted(ids, key=lambda i: (-model.get_score(i), i))]
    whole = math.log(sum(1 / (r + 2.7) for r in range(len(pieces))))
    return {p: -math.log(r + 2.7) - whole for r, p in enumerate(pieces)}


class WordTokens(dict):
    """Number of tokens by word; unknown words are added on demand.

    A character that no piece covers takes one token for each of its UTF-8
    bytes.  Between equally good segmentations the one with fewer tokens counts.
    """

    def __init__(self, scores: dict[str, float]):
        super().__init__()
        # the score of every end of a piece, None if it is no piece itself: a piece can only start where these go on
        self.ends = {piece[i:]: scores.get(piece[i:]) for piece in scores for i in range(len(piece))}
        self.longest = max(map(len, scores), default=1)
        self.byte = min(scores.values(), default=0.0) - 10
        self.root: tuple = (0.0, 0, {})
        self.nodes = 0

    def __missing__(self, word: str) -> int:
        if self.nodes > MOST_NODES:
            self.clear()
            self.root, self.nodes = (0.0, 0, {}), 0
        text, path, ends = SPACE + word, [self.root], self.ends
        first = 0  # the place in the text that the path begins at
        for end, letter in enumerate(text, 1):
            node = path[-1][2].get(letter) if end <= SHARED else None
            if len(path) > 2 * self.longest + SHARED:
                first += len(path) - self.longest
                del path[:-self.longest]
            if node is None:
                size = 1 if letter < "\x80" else len(letter.encode("utf-8", "surrogatepass"))
                best, fewest = path[-1][0] + size * self.byte, path[-1][1] + size
                for start in range(end - 1, first - 1, -1):
                    score = ends.get(text[start:end], 0)
                    if score == 0:
                        break
                    if score is not None:
                        score += path[start - first][0]
                        if score > best or score == best and path[start - first][1] < fewest:
                            best, fewest = score, path[start - first][1] + 1
                node = (best, fewest, {} if end <= SHARED else None)
                if end <= SHARED:
                    path[-1][2][letter] = node
                    self.nodes += 1
            path.append(node)
        if len(text) <= SHARED:
            self[word] = path[-1][1]
        return path[-1][1]


def token_count(text: Column, scores: dict[str, float]) -> Column:
    """Tokens of each whole text, word by word between white space; 0 for a null or empty text."""
    spark = SparkSession.active()
    bound_batches(spark)
    shared = spark.sparkContext.broadcast(scores)

    @F.arrow_udf("long")
    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = WordTokens(shared.value)
        for texts in batches:
            yield pa.array([sum(map(tokens.__getitem__, (t.as_py() or "").split())) for t in texts], pa.int64())

    return counted(text)
