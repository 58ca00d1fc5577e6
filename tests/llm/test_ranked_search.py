"""Ranked search against scoring every document."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from hearth.llm import decontaminate, ranked_search


def terms_of(text):
    return re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "").encode())


def expected_ranks(docs, items, k):
    counted = [(i, Counter(terms_of(text))) for i, text in docs]
    sizes = [sum(c.values()) for _, c in counted]
    n_docs, n_terms = sum(n > 0 for n in sizes), sum(sizes)
    having = Counter(term for _, c in counted for term in c)
    weight = {term: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for term, n in having.items()}
    out = []
    for name, text in set(items):
        scores = []
        for (i, c), n in zip(counted, sizes):
            m = 75 + 25 * n * n_docs // n_terms
            score = sum(weight[t] * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in terms_of(text) if t in c)
            if score > 0 and i is not None:
                scores.append((-score, i))
        out += [(name, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize(("index_terms", "block_words"), [(10**6, 10**6), (40, 3)])
def test_ranks(spark, odd_docs, no_docs, monkeypatch, index_terms, block_words):
    monkeypatch.setattr(ranked_search, "INDEX_TERMS", index_terms)
    monkeypatch.setattr(ranked_search, "FIRST_PLACES", 2)
    monkeypatch.setattr(decontaminate.item_blocks, "__defaults__", (block_words,))
    rng = np.random.default_rng(4)
    made = [(100 + i, " ".join(f"t{int(t)}" for t in rng.zipf(1.4, rng.integers(1, 40)) % 50)) for i in range(300)]
    docs = odd_docs.select("doc_id", "text").unionByName(spark.createDataFrame(made, "doc_id long, text string")).repartition(3)
    items = [(1, "t1 t2 T3 t3"), (1, "t1 t2 T3 t3"), (2, "t7 t8 t9 t10 t11 t12, shared5"), (3, None), (4, "?"), (5, "nowhere to be found"), (6, "shared1 Line wörds"), (None, "t4"), (7, " ".join(f"t{i}" for i in range(50)))]
    found = ranked_search.rank_documents(docs, spark.createDataFrame(items, "item_id int, text string"), 20)
    assert found.columns == ["item_id", "rank", "doc_id", "score"] and dict(found.dtypes)["item_id"] == "int"
    assert sorted(map(tuple, found.collect()), key=str) == expected_ranks([tuple(r) for r in docs.collect()], items, 20)
    assert ranked_search.rank_documents(no_docs, spark.createDataFrame(items, "item_id int, text string")).count() == 0
