"""Operators on single documents and on repeated text, against plain Python versions."""

import hashlib
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hearth.llm import decontaminate, language, line_labels, quality_score, repeats, secrets, similarity
from hearth.llm.words import PLAIN, SPACED, word_blocks

TEXTS = ["a b\tc", None, "", "  x\ny ", "é ß z", "1,2;Ab\x1cC", "end", "end"]


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "").encode()


def plain_words(text):
    return re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


@pytest.mark.parametrize("block_bytes", [1, 5, 1000])
@pytest.mark.parametrize(("kind", "split"), [(SPACED, lambda t: (t or "").encode().split()), (PLAIN, plain_words)])
def test_words_and_codes(kind, split, block_bytes):
    codes, found = {}, []
    for block in word_blocks(pa.array(TEXTS), kind, block_bytes):
        ends = block.end()
        for a, b in zip(block.first, block.first[1:]):
            found.append([bytes(block.data[x:y]) for x, y in zip(block.start[a:b], ends[a:b])])
            for word, code in zip(found[-1], block.code[a:b]):
                assert codes.setdefault(word.lower() if kind is PLAIN else word, code) == code
    assert [[w.lower() if kind is PLAIN else w for w in words] for words in found] == [split(t) for t in TEXTS]
    assert len(set(codes.values())) == len(codes)


def test_every_letter_counts():
    swapped = pa.array(["a" * 1024 + "b" * 1024, "b" * 1024 + "a" * 1024, "a" * 1023 + "b" + "a" * 1024, "a" * 2047 + "b"])
    for kind in (SPACED, PLAIN):
        assert len({int(block.code[0]) for block in word_blocks(swapped, kind, 1)}) == 4
        assert len(set(next(word_blocks(swapped, kind)).code.tolist())) == 4


def expected_repeats(rows):
    starts, out = {}, []
    split = [(i, (t or "").encode().split()) for i, t in rows]
    for i, words in split:
        for j in range(len(words) - 12):
            if i is not None:
                key = tuple(words[j : j + 13])
                starts[key] = min(i, starts.get(key, i))
    for i, words in split:
        gone = {k for j in range(len(words) - 12) for k in range(j, j + 13) if i is not None and starts[tuple(words[j : j + 13])] < i}
        out.append((i, len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode()))
    return out


def test_repeated_passages(odd_docs, no_docs):
    rows = [(r["doc_id"], r["text"]) for r in odd_docs.collect()]
    got = [tuple(r) for r in repeats.remove_repeats(odd_docs).collect()]
    assert sorted(got, key=str) == sorted(expected_repeats(rows), key=str)
    assert repeats.remove_repeats(no_docs).count() == 0


def test_repeated_passages_in_many_groups(odd_docs, monkeypatch):
    few = repeats.groups_needed(odd_docs)
    monkeypatch.setattr(repeats, "GROUP_BYTES", 100_000)
    monkeypatch.setattr(repeats, "STEP_BYTES", 1000)
    assert few == 1 and repeats.groups_needed(odd_docs) > 4 and repeats.groups_needed(odd_docs.union(odd_docs)) > 8
    rows = [(r["doc_id"], r["text"]) for r in odd_docs.collect()]
    assert sorted(map(tuple, repeats.remove_repeats(odd_docs).collect()), key=str) == sorted(expected_repeats(rows), key=str)


def expected_classes(rows):
    sets = {}
    for i, text in rows:
        words = plain_words(text)
        size = min(5, len(words))
        if i is not None and size:
            sets.setdefault(frozenset(tuple(words[j : j + size]) for j in range(len(words) - size + 1)), []).append(i)
    every = list(sets)
    linked = {a: [b for b in every if a != b and len(a & b) >= 0.8 * len(a | b)] for a in every}
    out = {i: (i, 0, 1) for i, _ in rows if i is not None}
    for a in every:
        group, todo = {a}, [a]
        while todo:
            new = [b for b in linked[todo.pop()] if b not in group]
            group.update(new)
            todo += new
        for i in sets[a]:
            out[i] = (min(x for b in group for x in sets[b]), len(linked[a]), len(sets[a]))
    return out


@pytest.mark.parametrize("leaf_sets", [4, 1000])
def test_similar_documents(spark, odd_docs, no_docs, leaf_sets, monkeypatch):
    monkeypatch.setattr(similarity, "LEAF_SETS", leaf_sets)
    base = [f"w{i}" for i in range(200)]
    versions = [(100 + k, " ".join(w if i != 7 * k else f"new{k}" for i, w in enumerate(base))) for k in range(12)]
    half = [(200, " ".join(base[:100] + [f"other{i}" for i in range(100)]))]
    docs = odd_docs.select("doc_id", "text").unionByName(spark.createDataFrame(versions + half, "doc_id long, text string"))
    rows = [tuple(r) for r in docs.collect()]
    assert {r["doc_id"]: tuple(r)[1:] for r in similarity.similar_documents(docs).collect()} == expected_classes(rows)
    if leaf_sets == 1000:
        assert similarity.similar_documents(no_docs).count() == 0
        kept = [r["doc_id"] for r in similarity.keep_one_each(docs).collect()]
        assert not {7, *range(101, 112)} & set(kept) and {None, 1, 2, 6, 100, 200} <= set(kept)


@pytest.mark.parametrize("level", [0.8, 0.6])
def test_similar_pairs_meet(level):
    rng = np.random.default_rng(3)
    n, runs = 20_000, similarity.runs_needed(level)
    one, other = rng.integers(0, 2**63, (2, n, similarity.SAMPLED), np.uint64)
    other = np.where(rng.random(one.shape) < level, one, other)
    paths = []
    for tokens in (one, other):
        batch = pa.RecordBatch.from_arrays([pa.array(range(n)), pa.array([t.tobytes() for t in tokens])], ["rep", "tokens"])
        paths.append(np.asarray(next(similarity._paths(runs)(iter([batch]))).column(similarity.DEPTH)).reshape(n, runs))
    found = (paths[0] == paths[1]).any(1) & ((one == other).sum(1) >= similarity.least_agreeing(level))
    assert 1 - found.mean() < 2 * (1 - similarity.RECALL)


@pytest.mark.parametrize("block_words", [3, 10_000])
def test_benchmark_passages(spark, odd_docs, no_docs, block_words, monkeypatch):
    items = [("b", " ".join(f"Shared{i}," for i in range(20, 35))), ("a", "same LINE same"), ("a", "same line"), (None, "word3 then3"), ("z", "!?"), ("n", None), ("far", "not there at all")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    monkeypatch.setattr(decontaminate.item_blocks, "__defaults__", (block_words,))
    windows = {}
    for name, text in items:
        words = plain_words(text)
        size = min(10, len(words))
        for j in range(len(words) - size + 1 if size else 0):
            windows.setdefault(tuple(words[j : j + size]), set()).add(name)
    expected = []
    for row in odd_docs.collect():
        words, hit, names = plain_words(row["text"]), set(), set()
        for size in {len(w) for w in windows}:
            for j in range(len(words) - size + 1):
                if found := windows.get(tuple(words[j : j + size])):
                    hit.update(range(j, j + size))
                    names |= found - {None}
        expected.append((row["doc_id"], len(words), len(hit), len(names), hashlib.sha256(",".join(sorted(names)).encode()).hexdigest(), bool(hit)))
    assert Counter(tuple(r) for r in decontaminate.find_contamination(odd_docs, benchmark).collect()) == Counter(expected)
    assert decontaminate.find_contamination(no_docs, benchmark).count() == 0
    assert not any(r["contaminated"] for r in decontaminate.find_contamination(odd_docs, benchmark.limit(0)).collect())
    assert 5 in {r["doc_id"] for r in decontaminate.drop_contaminated(odd_docs, benchmark, 3).collect()}
    clean = decontaminate.drop_contaminated(odd_docs, benchmark)
    assert clean.columns == odd_docs.columns and clean.count() == sum(not e[-1] for e in expected)


# All credentials here are made up for the test.
KEY, RANDOM = "AKIA" + "EXAMPLE" * 2, "wJalrXUt9bFEMI7K7MDENG9bPxR4fiCY"


@pytest.mark.parametrize(("text", "found"), [
    (None, []), ("token=short", []), ("Password: 'hunter2hunter2'", ["assign"]), ("token=secret:abcdefgh12", []),
    ("é " + "ab12" * 8, ["hex"]), (KEY + "!", ["access"]), ("AKIA123", []), (f"see {RANDOM} here", []),
    (f"user = anna\nvalue {RANDOM}", ["identifier", "random"]), (f"user = anna\n\nvalue {RANDOM}", []), (f"user = anna {'x ' * 150}{RANDOM}", []),
    (f"{RANDOM} at https://db.example/x", ["random", "endpoint"]), ("user = anna at https://db.example/x", []),
    (f"AWS_ACCESS_KEY_ID={KEY}\nAWS_SECRET_ACCESS_KEY={RANDOM}", ["access", "random"]), (f"AWS_SECRET_ACCESS_KEY={RANDOM}\nREGION=north", []),
    (f"DB_USER=anna\nDB_PASS={RANDOM}", ["identifier", "random"]), (f"AccountName=store;AccountKey={RANDOM}==;", ["identifier", "random"]),
    ("postgres://anna:hunter2@db.example/x", ["endpoint", "random"]), (f"https://api.example/v1?api-key={RANDOM}&x=1", ["endpoint", "random"]),
    (f"client_id={RANDOM}", []), (f"client_id = {RANDOM}", []), (f"postgres://anna:{RANDOM}@db.example/x", ["endpoint", "random"]),
])
def test_secrets(text, found):
    strong, linked = secrets.find_secrets(text)
    assert [s[2] for s in sorted(strong + linked)] == found
    assert (secrets.redact(text) == text) == (not found)


ORDINARY = [
    *(f"https://{site}" for site in (
        "en.wikipedia.org/wiki/World_War_II_in_1944", "github.com/Foo/bar/blob/main/src/App2.tsx", "docs.example/d/1BxiMVs0XRA5nFMdKvBdBZjgmUUqptlbs74OgvE2upms/edit",
        "shop.example/p/ThinkPad-X1-Carbon-Gen9-20XW", "news.example/2024/05/14/Market-Report-Q2?utm_source=Mail2024&gclid=EAIaIQobChMI8b3X5pCQ", "video.example/watch?v=dQw4w9WgXcQ&list=PL9tY0BWXOZFu8MzzbTHDmPGSv",
        "example.org/a/b/c.html#Section-2.1", "user.example/login?next=/Account/Overview2", "img.example/static/IMG_20240514_093122_HDR.jpg", "cdn.example/assets/main.4f9D2cB1aQ7xZk3L.js",
        "example.com:8080/Path/To/File2", "example.org/~Anna/Thesis_Final_v2.pdf")),
    "http://10.0.0.1:8080/Status/Page2", "s3://Data-Lake-2024/Year2023/Month12/part-0001.parquet", "192.168.0.12:5432",
    *("/usr/local/lib/Python3/SitePackages", "Users/Anna/Documents/Report_2024_v2_Final", "src/main/java/org/Example/App2Controller", "C/Windows/System32/DriverStore/FileRepository", "./node_modules/React18/dist/ReactDom2",
      "/var/log/App1/Error_2024-05-14", "tests/Unit2/TestLoginPage_Edge123", "home/Anna/Pictures/Summer2023/DSC01234", "build/Release64/MyApp2024Setup", "Vendor/Package3/Autoload_Real2Static"),
    *("iPhone15ProMax256GBBlueTitanium", "ThinkPadX1CarbonGen9-20XW", "Sony-WH-1000XM5-Headphones", "Samsung_QE55Q80CATXXH_QLED", "C3PO-R2D2-BB8-K2SO-Droids", "HP-LaserJet-Pro-M404dn-W1A53A", "2024-05-14T09-31-22Z-Backup",
      "WD-Black-SN850X-2TB-NVMe-M2-2280", "B08N5WRWNW-Echo-Dot-4th-Gen", "NVIDIA-GeForce-RTX4090-24GB-GDDR6X", "LG-OLED55C3PUA-4K-Smart-TV", "IMG_20240514_093122_HDR_Edited", "DSC01234-Pano-HDR-v2",
      "PlayStation5SlimDigitalEdition", "WorldWarIIHistoryVolume12Chapter3", "Bosch-Serie6-WAN28K43-Washer", "Canon-EF24-105mm-F4L-IS-II", "Boeing737MAX8AircraftManual", "Windows11ProfessionalEdition64Bit", "Nike-Air-Max-90-Essential-Size42",
      "Lego-Technic-42115-Lamborghini", "OpenAccessJournal2023Volume4Issue2", "Dyson-V15-Detect-Absolute-2023", "FritzBox7590AXRouterHandbuch", "COVID19VaccinationCenterBerlin"),
]


def test_ordinary_names_are_no_secrets():
    assert len(ORDINARY) >= 50
    for name in ORDINARY:
        for text in (name, f"login: anna\nread {name} first", f"user={name}"):
            assert secrets.find_secrets(text) == ([], []), text
            assert secrets.redact(text) == text


def plain_secrets(text):
    """Secrets by form, straight from their patterns."""
    assign = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [(m.start(), 0, "assign", m.end()) for m in re.finditer(assign, text, re.ASCII) if len(m[2]) >= 8]
    spans += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    spans += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans)]


def test_where_secrets_are(spark):
    rng = np.random.default_rng(6)
    pieces = [KEY, "ab12" * 9, "token: 'abcdefgh1'", "API_KEY=x.y-z/1234", "secret = short", "é😀", "words of text", "AKIA12", "\n", "passwd:" + "0f" * 20, "=", RANDOM, "https://x.example/a"]
    texts = ["".join(rng.choice(pieces, 8)) if i % 2 else " ".join(rng.choice(pieces, 8)) for i in range(300)]
    rows = secrets.scan_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for row in rows:
        base = plain_secrets(texts[row["doc_id"]])
        assert (row["n_assign"], row["n_access"], row["n_hex"]) == tuple(sum(s.startswith(kind) for s in base) for kind in ("assign", "access", "hex"))
        assert row["base_sha256"] == hashlib.sha256(",".join(base).encode()).hexdigest()
        spans = row["spans"].split(",") if row["spans"] else []
        assert [s for s in spans if s.split(":")[0] in ("assign", "access", "hex")] == base and len(spans) == len(base) + row["n_linked"]


def test_secret_table(odd_docs, no_docs):
    assert secrets.scan_secrets(odd_docs).agg(F.sum("n_assign"), F.sum("n_linked")).first() == (0, 0)
    assert secrets.scan_secrets(no_docs).count() == 0 and secrets.redact_documents(odd_docs).count() == 12


def test_line_field_learns_and_decodes():
    rng = np.random.default_rng(1)
    marks = [np.repeat(rng.integers(0, 2, 6), 5) for _ in range(60)]
    lines = [np.stack([np.ones(30), m + rng.normal(0, 0.7, 30)], axis=1) for m in marks]
    field = line_labels.fit_field(lines[:40], marks[:40])
    right = np.mean([(field.label(x) == m).mean() for x, m in zip(lines[40:], marks[40:])])
    alone = np.mean([((x[:, 1] > 0.5) == m).mean() for x, m in zip(lines[40:], marks[40:])])
    assert right > alone + 0.05
    scores = lines[0][:6] @ field.look
    best = max(np.ndindex(*[2] * 6), key=lambda y: sum(scores[range(6), y]) + sum(field.follow[a, b] for a, b in zip(y, y[1:])))
    assert field.label(lines[0][:6]).astype(int).tolist() == list(best)


def test_line_counts(odd_docs, no_docs):
    field = line_labels.fit_field([], [])
    got = {r["doc_id"]: r for r in line_labels.judge_quality(odd_docs, field).collect()}
    assert [got[i]["n_words"] for i in (1, 2, 3, 4, 10)] == [0, 0, 0, 1, 6] and got[10]["n_dup_lines"] == 2
    assert got[10]["n_repeat_words"] == 0 and got[1]["base_failed"] and got[6]["kept"]
    text = "a b c d e #x a b c d e\nf é$"
    (row,) = [dict(zip(("w", "c", "s", "d", "r"), (v[0] for v in list(line_labels.judge_texts(pa.array([text]), field).values())[:5])))]
    assert row == {"w": 13, "c": 15, "s": 2, "d": 0, "r": 10}
    assert line_labels.judge_quality(no_docs, field).count() == 0


def test_language_sample_is_bounded(spark):
    long = "uno dos tres cuatro " * 50_000
    docs = spark.createDataFrame([(i, long, "es") for i in range(5)], "doc_id long, text string, lang string")
    assert 0 < len(language.sample_dictionaries(docs)["es"]) <= 5 * (language.SAMPLE_CHARS + 1)
    assert len(language.letters(long)) == len(long) - 1


def _share_right(rows, label, guess):
    return sum(r[label] == r[guess] for r in rows) / len(rows)


def test_held_out_accuracy(spark, data_root, odd_docs, no_docs):
    tables = f"{data_root}/sf0.1"
    docs, labels = (spark.read.parquet(f"{tables}/{name}.parquet") for name in ("documents", "labels"))
    scorer, prior = quality_score.train_scorer(docs, labels)
    assert 0.75 < prior < 0.95
    scored = quality_score.score_quality(docs, scorer).filter("held_out").join(labels, "doc_id").collect()
    assert _share_right(scored, "quality", "predicted") > 0.95
    dictionaries = language.sample_dictionaries(docs)
    named = language.identify_language(docs, dictionaries).filter("held_out").join(docs.select("doc_id", "lang"), "doc_id").collect()
    assert _share_right(named, "lang", "lang_pred") > 0.985
    kept = line_labels.judge_quality(docs, line_labels.train_field(docs, labels)).join(labels, "doc_id").filter("not base_failed").collect()
    assert sum(r["kept"] for r in kept if r["quality"] == 1) > 0.99 * sum(r["quality"] for r in kept)
    assert sum(r["kept"] for r in kept if r["quality"] == 0) < 0.2 * sum(1 - r["quality"] for r in kept)
    odd = {r["doc_id"]: r for r in language.identify_language(odd_docs, dictionaries).collect()}
    assert all(odd[i]["lang_pred"] == "und" and odd[i]["score"] == 0 for i in (1, 2, 3))
    assert quality_score.score_quality(odd_docs, scorer).count() == 12
    assert quality_score.score_quality(no_docs, None).count() == language.identify_language(no_docs, {}).count() == 0
