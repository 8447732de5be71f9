"""Ranked search against scoring every document by plain loops.  All texts are made up for the tests."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from laneway.llm import lexical

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def split(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, queries, k=10):
    counts = {doc: Counter(split(text)) for doc, text in docs}
    n, words = sum(bool(c) for c in counts.values()), sum(c.total() for c in counts.values())
    held = Counter(term for c in counts.values() for term in c)
    rows = []
    for item, text in queries:
        scores = []
        for doc, c in counts.items():
            score = 0
            for term in set(split(text)) & set(c):
                weight = math.floor(1000 * math.log((2 * n + 2) / (2 * held[term] + 1)))
                size = 10 + 90 * c.total() * n // words
                score += weight * (1_000_000_000 * c[term] // (1000 * c[term] + 8 * size))
            if score > 0:
                scores.append((-score, doc))
        rows += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows)


@pytest.mark.parametrize("segment_bytes", [lexical.SEGMENT_BYTES, 20_000])
def test_ranking_equals_scoring_every_document(spark, segment_bytes):
    pick = random.Random(3)
    vocabulary = [f"w{k}" for k in range(400)] + ["Été", "naïve", "ÉTÉ", "x"]
    weights = [1 / (k + 1) for k in range(len(vocabulary))]

    def prose(words):
        return pick.choice([" ", "_", ", "]).join(pick.choices(vocabulary, weights, k=words))

    docs = [(3 * k, prose(pick.choice([1, 5, 40, 200]))) for k in range(3000)]
    docs += [(1, None), (2, ""), (4, " -- "), (5, "W0 " * 5000), *((10_000 + k, "w300 W301 w302") for k in range(400))]
    queries = [(k, prose(12)) for k in range(40)] + [(90, "w300 w301"), (91, None), (92, "unheard"), (93, "W7 w7")]
    table = spark.createDataFrame([(*row, 0) for row in docs], "doc_id long, text string, score int").repartition(3)
    asked = spark.createDataFrame(queries, "item_id long, text string")
    found = lexical.best_documents(table, asked, segment_bytes=segment_bytes).collect()
    assert sorted(map(tuple, found)) == expected(docs, queries)


def test_queries_with_one_id_are_one(spark):
    docs = [(k, f"alpha{k} beta gamma{k % 2}") for k in range(5)]
    rows = [(None, "alpha1"), (None, "gamma0"), (None, "gamma0")]
    found = lexical.best_documents(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(rows, "item_id long, text string")
    )
    assert sorted(tuple(row)[1:] for row in found.collect()) == [row[1:] for row in expected(docs, [(0, "alpha1 gamma0")])]


def test_no_documents_or_queries(spark):
    docs, queries = (spark.createDataFrame([(1, "some text")], f"{name} long, text string") for name in ("doc_id", "item_id"))
    assert lexical.best_documents(docs.limit(0), queries).count() == 0
    assert lexical.best_documents(docs, queries.limit(0)).count() == 0


def test_numbers_survive_compression():
    numbers = np.array([0, 1, 127, 128, 16383, 16384, 2**31, 5])
    assert (lexical.decompress(lexical.compress(numbers)[0]) == numbers).all()
