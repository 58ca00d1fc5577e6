"""The filter audit against a plain run of every order."""

import re
from fractions import Fraction
from itertools import permutations

from hearth.llm import filter_audit


def failures(rows):
    """The filters that each row fails."""
    out = []
    for i, text, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        copy = i is not None and any(j is not None and j < i and (other or "") == text for j, other, *_ in rows)
        tests = (len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), re.search("[#$%&*|]", text), copy)
        out.append({name for name, failed in zip("ABCDE", tests) if failed})
    return out


def expected_audit(rows, labels):
    marks = {name: {i for i, *values in labels if values[at] == 1 and i is not None} for at, name in enumerate(("good", "toxic"))}
    out = []
    parts = {}
    for row, failed in zip(rows, failures(rows)):
        parts.setdefault(row[2] or "", []).append((row[0], failed))
    for part, docs in parts.items():
        share = dict.fromkeys("ABCDE", 0)
        steps = []
        for order in permutations("ABCDE"):
            left = docs
            for step, name in enumerate(order, 1):
                gone = [d for d in left if name in d[1]]
                left = [d for d in left if name not in d[1]]
                share[name] += len(gone)
                steps.append((name, (part, "".join(order), step, len(left), len(gone), sum(name in f for _, f in docs) - len(gone), sum(f == {name} for _, f in docs),
                                     *(sum(i in marks[mark] for i, _ in gone) for mark in ("good", "toxic")))))
        out += [(*values, share[name]) for name, values in steps]
    return sorted(out)


def test_audit(spark, odd_docs, no_docs):
    varied = " ".join(f"w{i}" for i in range(250))
    made = [(30, varied, "en"), (31, varied, "en"), (32, varied + " #", "en"), (33, varied.upper(), "de"), (34, "a b " * 150, "en"), (35, "A& " * 300, None), (36, varied + "\x0b x", "de"), (37, varied, "de")]
    docs = odd_docs.selectExpr("doc_id", "text", "if(doc_id % 2 = 0, 'en', null) as lang", "class_id as failed", "class_id as first").unionByName(
        spark.createDataFrame(made, "doc_id long, text string, lang string"), allowMissingColumns=True)
    marks = [(30, 1, 0), (31, 1, 1), (31, 0, 1), (6, 1, None), (7, None, 1), (34, 0, 1), (None, 1, 1), (999, 1, 1)]
    labels = spark.createDataFrame(marks, "doc_id long, quality int, toxic int")
    got = sorted(map(tuple, filter_audit.audit_filters(docs, labels).collect()))
    assert got == expected_audit([(r["doc_id"], r["text"], r["lang"]) for r in docs.collect()], marks)
    assert filter_audit.audit_filters(no_docs.withColumnRenamed("class_id", "lang"), labels).count() == 0


def test_shares_are_exact():
    # Two filters that overlap in 1 of 4 documents, and one that removes nothing.
    removed = [len({x for i, own in enumerate(({1, 2}, {2, 3, 4}, set())) if s >> i & 1 for x in own}) for s in range(8)]
    assert filter_audit.shapley_values(removed) == [Fraction(3, 2), Fraction(5, 2), 0]
