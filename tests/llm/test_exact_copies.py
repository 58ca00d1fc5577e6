"""Exact copies against a plain grouping by text."""

import hashlib
import io
import re
from contextlib import redirect_stdout

import pytest

from hearth.llm import exact_copies


def expected_copies(rows):
    plain = [(i, re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) for i, text in rows]
    groups = {}
    for i, text in plain:
        groups.setdefault(text, []).append(i)
    out = []
    for i, text in plain:
        keep = max((x for x in groups[text] if x is not None), default=None)
        out.append((i, keep, len(groups[text]), i == keep, hashlib.sha256(text.encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def copies(spark, odd_docs):
    """Texts that differ late, in case, in length only, or in letters that are no A-Z."""
    long = "same start " * 40
    rows = [(20, long + "x"), (21, long + "y"), (22, long.upper() + "X"), (23, "Äb"), (24, "äb"), (25, "ÄB"), (26, "ab"), (26, "other"), (27, "OTHER"), (None, "alone"), (None, "alone"), (-5, "ONE")]
    return odd_docs.select("doc_id", "text").unionByName(spark.createDataFrame(rows, "doc_id long, text string"))


@pytest.mark.parametrize(("bits", "large"), [(1 << 26, 10_000), (1 << 15, 2)])
def test_copies(copies, no_docs, monkeypatch, bits, large):
    monkeypatch.setattr(exact_copies, "BITMAP_BITS", bits)
    monkeypatch.setattr(exact_copies, "LARGE_GROUPS", large)
    found = exact_copies.find_copies(copies, exact_copies.text_digest().alias("text_sha256"))
    assert sorted(map(tuple, found.collect()), key=str) == expected_copies([tuple(r) for r in copies.collect()])
    assert exact_copies.find_copies(no_docs).count() == 0


def test_copies_go(odd_docs):
    left = exact_copies.drop_copies(odd_docs)
    assert left.columns == odd_docs.columns
    assert sorted(r["doc_id"] for r in left.collect()) == [2, 3, 4, 5, 7, 7, 8, 9, 10]


def test_no_python_on_the_way(odd_docs):
    plan = io.StringIO()
    with redirect_stdout(plan):
        exact_copies.find_copies(odd_docs).explain()
    assert "Python" not in plan.getvalue() and "Arrow" not in plan.getvalue()
