"""Piece counts against greedy longest-match tokenisation."""

import random

from opslake.llm.token_counts import WORD_END, PieceCounter, piece_counts, read_pieces


def greedy(word, pieces):
    word, count = word + WORD_END, 0
    while word:
        size = next((n for n in range(len(word), 0, -1) if word[:n] in pieces), 0)
        if not size:
            return 1
        word, count = word[size:], count + 1
    return count


def test_matches_greedy_longest_match():
    rng = random.Random(5)
    for _ in range(40):
        make = lambda n: bytes(rng.choice(b"abc") for _ in range(rng.randrange(1, n)))
        pieces = {make(6) for _ in range(12)} | {make(5) + WORD_END for _ in range(6)} | {WORD_END} | (
            {b"a", b"b", b"c"} if rng.random() < 0.7 else set())
        counter = PieceCounter(pieces)
        for _ in range(50):
            word = make(14)
            assert counter[word] == greedy(word, pieces), (word, pieces)


def test_counts_whole_documents(spark):
    pieces = read_pieces()
    texts = [None, "", "Hello world's  größte\x0bTokens 12", "a" * 900, "𝒳 ok ok"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id bigint, text string, n_words int")
    known = set(pieces)
    want = [(i, len(w), sum(greedy(x, known) for x in w)) for i, t in enumerate(texts)
            for w in [(t or "").lower().encode().split()]]
    assert sorted(map(tuple, piece_counts(docs, pieces).collect())) == want
