import os
import random

from padron.llm import token_counts
from padron.llm.token_counts import SPACE, WordTokens, piece_scores, token_count
from pyspark.sql import functions as F


def brute_force(word, scores, byte):
    """Best score and fewest tokens over all segmentations of a short word."""
    if not word:
        return 0.0, 0
    size = len(word[0].encode())
    ways = [(size * byte, size, word[1:])] + [(scores[word[:n]], 1, word[n:]) for n in range(1, len(word) + 1) if word[:n] in scores]
    return min(((s + rest[0], n + rest[1]) for s, n, tail in ways for rest in [brute_force(tail, scores, byte)]), key=lambda x: (-round(x[0], 9), x[1]))


def test_counts_match_all_segmentations(monkeypatch):
    rng = random.Random(11)
    letters = "abcé" + SPACE
    scores = {"".join(rng.choices(letters, k=rng.randint(1, 4))): -rng.uniform(1, 9) for _ in range(60)}
    for most in (10, 10**6):
        monkeypatch.setattr(token_counts, "MOST_NODES", most)
        tokens = WordTokens(scores)
        for _ in range(300):
            word = "".join(rng.choices("abcéx", k=rng.randint(1, 8)))
            assert tokens[word] == brute_force(SPACE + word, scores, tokens.byte)[1]


def test_texts_are_the_sum_of_their_words(spark):
    scores = piece_scores(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = [None, "", " \n ", "the", "the the\tthe", "the " * 30000, "x" * 50000]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select(token_count(F.col("text"), scores).alias("n")).collect()
    assert [r.n for r in rows][:6] == [0, 0, 0, 1, 3, 30000] and rows[6].n > 0


def test_long_words_are_counted_without_the_trie(monkeypatch):
    rng = random.Random(12)
    scores = {"".join(rng.choices("abc", k=rng.randint(1, 5))): -rng.uniform(1, 9) for _ in range(40)}
    word = "".join(rng.choices("abcx", k=3000))
    whole = WordTokens(scores)
    monkeypatch.setattr(token_counts, "SHARED", 10**6)
    expected = WordTokens(scores)[word]
    monkeypatch.setattr(token_counts, "SHARED", 20)
    assert whole[word] == expected and whole.nodes <= 20 and word not in whole.keys()
