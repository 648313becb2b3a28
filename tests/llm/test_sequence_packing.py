"""Packing as an exact round trip of all tokens, and its cuts against trying them all."""

import os
import random
import zlib
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

from opslake.llm import sequence_packing as sp


def test_cuts_are_the_cheapest():
    rng = random.Random(4)
    for _ in range(60):
        places = [0, *np.cumsum([rng.randrange(1, 9) for _ in range(rng.randrange(1, 25))]).tolist()]
        costs = [rng.randrange(6) for _ in places]

        @lru_cache(None)
        def least(j):
            return 0 if j == 0 else costs[j] + min(
                least(i) + 10 - places[j] + places[i] for i in range(j) if places[j] - places[i] <= 10)
        cuts = sp.best_cuts(places, costs, 10)
        spent = sum(10 - b + a + costs[places.index(b)] for a, b in zip(cuts, cuts[1:], strict=False))
        assert cuts[0] == 0 and cuts[-1] == places[-1] and spent == least(len(places) - 1)


def test_every_token_lies_in_one_piece(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("doc_id", "text")
    odd = [(-1, None), (-2, ""), (-3, "a<|endoftext|>b  c \n\n d"), (-4, "word 12 é, " * 60_000)]
    docs = docs.union(spark.createDataFrame(odd, "doc_id bigint, text string"))
    exact = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = sorted(sp.packed_sequences(docs.repartition(3), sp.read_ranks()).collect(), key=lambda r: (r.doc_id, r.start))
    by_doc, by_sequence = {}, {}
    for r in pieces:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for r in docs.collect():
        ids = np.array([*exact.encode(r.text or "", add_special_tokens=False).ids, 0], "<u4")
        at = 0
        for p in by_doc.pop(r.doc_id):
            assert (p.start, p.doc_tokens) == (at, len(ids))
            assert p.ids_crc32 == zlib.crc32(ids[at:at + p.length].tobytes())
            at += p.length
        assert at == len(ids)
    assert not by_doc
    filled = []
    for parts in by_sequence.values():
        parts.sort()
        ends = np.cumsum([n for _, n in parts])
        assert [o for o, _ in parts] == [0, *ends[:-1]] and ends[-1] <= 1024
        filled.append(ends[-1])
    assert sum(filled) > 0.97 * 1024 * (len(filled) - 3)
    assert sp.packed_sequences(docs.limit(0), sp.read_ranks()).count() == 0
