"""Packing, token shards and the URL filter."""

import re
import tracemalloc
from urllib.parse import urljoin

import numpy as np
import pytest
from pyspark.sql import functions as F

from hearth.llm import packing, token_shards, url_filter
from hearth.session import materialize, scratch_path


def test_packing_fits_and_is_cheap():
    rng = np.random.default_rng(2)
    sizes = [*rng.integers(1, 60, 300).tolist(), 64, 64, 1]
    places, lengths = packing.pack_lengths(sizes, (16, 32, 64), lambda n: 4 + n)
    used = np.zeros(len(lengths), int)
    for size, (sequence, start) in sorted(zip(sizes, places), key=lambda x: x[1]):
        assert start == used[sequence]
        used[sequence] += size
    assert all(u <= n and (n == 16 or u > n // 2) for u, n in zip(used, lengths))
    assert sum(4 + n for n in lengths) < 1.05 * sum(sizes) * (4 + 64) / 64
    assert packing.pack_lengths([], (16,)) == ([], [])


def test_pack_documents(odd_docs, no_docs):
    sizes = packing.byte_tokens(odd_docs)
    rows = packing.pack_documents(sizes, (64, 4096), group_pieces=50).toPandas()
    assert rows.n_tokens.sum() == sizes.agg(F.sum("n_tokens")).first()[0]
    by_sequence = rows.groupby("sequence_id")
    assert (by_sequence.n_tokens.sum() <= by_sequence.sequence_length.first()).all()
    assert packing.pack_documents(packing.byte_tokens(no_docs)).count() == 0


@pytest.mark.parametrize("group_tokens", [1000, 10**9])
@pytest.mark.parametrize("width", [1, 2])
def test_sequences_hold_every_text(odd_docs, no_docs, width, group_tokens):
    docs = packing.text_tokens(odd_docs).withColumn("tokens", F.expr(f"cast(repeat(cast(tokens as string), {width}) as binary)"))
    rows = packing.build_sequences(docs, (64, 4096), width=width, group_tokens=group_tokens).collect()
    assert len({r["sequence_id"] for r in rows}) == len(rows)
    pieces = []
    for r in rows:
        assert r["sequence_length"] in (64, 4096) and len(r["tokens"]) == r["sequence_length"] * width
        assert set(r["tokens"][r["n_tokens"] * width :]) <= {token_shards.PADDING}
        stops = [*r["sequence_starts"][1:], r["n_tokens"]]
        pieces += [(i, at, bytes(r["tokens"][a * width : b * width])) for i, at, a, b in zip(r["doc_ids"], r["piece_starts"], r["sequence_starts"], stops)]
    end = bytes([token_shards.END]) * width
    expected = [(r["doc_id"], at // width, (bytes(r["tokens"] or b"") + end)[at : at + 4096 * width])
                for r in docs.collect() for at in range(0, len(r["tokens"] or b"") + width, 4096 * width)]
    assert sorted(pieces, key=str) == sorted(expected, key=str)
    assert packing.build_sequences(packing.text_tokens(no_docs)).count() == 0


@pytest.mark.parametrize("size", [1, 2, 7, 64, 1000])
def test_permutation(size):
    slots = token_shards.permute(np.arange(size), size, 5)
    assert sorted(slots.tolist()) == list(range(size))
    assert size < 64 or (slots != token_shards.permute(np.arange(size), size, 6)).any()


def test_token_shards_round_trip(spark, odd_docs, no_docs):
    stored = scratch_path(spark, "odd-docs")
    odd_docs.select("doc_id", F.col("text").cast("binary").alias("tokens")).write.parquet(stored)
    tokens = spark.read.parquet(stored)
    folder = scratch_path(spark, "shards")
    rows = token_shards.write_token_shards(tokens, folder, key=3, length=100, shard_sequences=64).orderBy("slot").collect()
    n = len(rows)
    assert [r["slot"] for r in rows] == list(range(n)) and all(r["byte_offset"] == r["slot"] % 64 * 101 for r in rows)
    sequences = [s.tobytes() for s in token_shards.read_sequences(spark, folder, 0, n, length=100, shard_sequences=64)]
    assert [s.tobytes() for s in token_shards.read_sequences(spark, folder, 70, 5, length=100, shard_sequences=64)] == sequences[70:75]
    stream = b"".join(sequences[i] for i in token_shards.permute(np.arange(n), n, 3)).replace(bytes([token_shards.PADDING]), b"")
    assert sorted(stream.split(bytes([token_shards.END]))[:-1]) == sorted(bytes(r["tokens"] or b"") for r in tokens.collect())
    empty = token_shards.write_token_shards(tokens.limit(0), scratch_path(spark, "shards"))
    assert empty.count() == 0

def test_token_shards_read_texts_twice(spark, odd_docs):
    """Once for the lengths and once to cut them; which documents a sequence holds follows from the lengths."""
    read = spark.sparkContext.accumulator(0)

    @F.udf("binary")
    def counted(text):
        read.add(1)
        return bytearray((text or "").encode())

    stored = materialize(odd_docs.select("doc_id", "text").coalesce(1), "documents")
    rows = token_shards.write_token_shards(stored.select("doc_id", counted("text").alias("tokens")), scratch_path(spark, "shards"), length=100).collect()
    docs = stored.collect()
    assert read.value <= 2 * len(docs)
    stream = [i for i, doc in enumerate(docs) for _ in range(len((doc["text"] or "").encode()) + 1)]
    held = [stream[at : at + 100] for at in range(0, len(stream), 100)]
    slots = token_shards.permute(np.arange(len(held)), len(held), 0).tolist()
    expected = {slot: (len(part), [docs[i]["doc_id"] for i in sorted(set(part))]) for slot, part in zip(slots, held)}
    assert {row["slot"]: (row["n_tokens"], row["doc_ids"]) for row in rows} == expected


def test_url_verdicts(spark):
    # Made-up pages; 5 redirects to 6, which names the blocked 7 as canonical; 8 is linked to an allowed page too.
    head = '<html><head>{}</head>'
    pages = [
        (1, "http://A.org/x", None, "a.org", "/x", "org/", "allow"), (2, "https://www.example.org/es/1?q#f", "", "www.example.org", "/es/1", "example.org/es/", "block"),
        (3, None, None, "", "", None, "allow"), (4, "no scheme", "", "", "", None, "allow"),
        (5, "http://s.net/a", head.format('<META HTTP-EQUIV="refresh" content="0; url=/b">'), "s.net", "/a", None, "block"),
        (6, "http://s.net/b/", head.format("<link href='http://t.com/de/x' rel='canonical'>"), "s.net", "/b/", None, "block"),
        (7, "https://t.com/de/x#top", "", "t.com", "/de/x", "com/de/", "block"),
        (8, "http://u.net/1", head.format("<link rel=canonical href=http://v.com/de/1><meta http-equiv=refresh content='1;url=http://v.com/fr/1'>"), "u.net", "/1", None, "allow"),
        (9, "http://u.net/1", "", "u.net", "/1", None, "allow"), (10, "http://notexample.org", "", "notexample.org", "", None, "allow"),
    ]
    table = spark.createDataFrame([p[:3] for p in pages], "page_id long, url string, html string")
    got = url_filter.judge_urls(table.select("page_id", "url"), url_filter.page_links(table))
    assert {tuple(r) for r in got.collect()} == {(p[0], *p[3:]) for p in pages}
    assert url_filter.judge_urls(table.limit(0).select("page_id", "url"), url_filter.page_links(table.limit(0))).count() == 0


# Made-up addresses and links.
PAGES = ["http://a.example/x/y/z.html?q=1", "https://b.example", "https://b.example/", "http://a.example/x/"]
TARGETS = ["/go?to=http://x.com/de/1", "../up", "../../../top", "./same", "a/./b/../c", "//c.example/p", "https://d.example/b?x#y", "?page=2", "plain", "/de/x/..", "http://e.example"]


def test_links_resolve_as_in_browsers(spark):
    pairs = [(page, target) for page in PAGES for target in TARGETS]
    found = spark.createDataFrame(pairs, "url string, target string").select(url_filter.resolve_link(F.col("target"), F.col("url")))
    expected = [urljoin(page, target) for page, target in pairs]
    ends = lambda address: re.sub(r"^([^:]*://[^/?#]*)/?", r"\1/", address)
    assert [ends(r[0]) for r in found.collect()] == list(map(ends, expected))


def test_links_that_are_none(spark):
    pages = [(1, "http://s.net/1", "<link rel=canonical href='/go?to=http://x.com/de/1'>"), (2, "http://s.net/2", "<!-- <link rel=canonical href='http://x.com/de/1'> -->"),
             (3, "http://s.net/3", "<link rel=canonical href='mailto:a@x.com/de/1'>"), (4, "http://s.net/4", "<link rel=canonical href='http://x.com/a/../de/1'>")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = url_filter.judge_urls(table.select("page_id", "url"), url_filter.page_links(table))
    assert {r["page_id"]: r["verdict"] for r in got.collect()} == {1: "allow", 2: "allow", 3: "allow", 4: "block"}


def plain_verdicts(pages):
    """Verdicts of pages without links: rules, then the other spellings of each address."""
    rows, groups = [], {}
    for page, url in pages:
        host, path, query = re.match(r"(?s).*?://([^/?#]*)([^?#]*)(\??[^#]*)", url).groups() if "://" in (url or "") else ("", "", "")
        host = host.lower()
        fits = [(len(rule), verdict, rule) for verdict, rule in url_filter.RULES if ("." + host).endswith("." + rule.split("/", 1)[0]) and path.startswith("/" + rule.split("/", 1)[1])]
        best = max(fits, default=(0, None, None))
        query = re.sub(r"[?&]+$", "", re.sub(r"(?i)(?<=[?&])(?:utm_[a-z]+|fbclid|gclid|ref)=[^&]*(?:&|$)", "", query))
        key = re.sub(r"^www\.|:(?:80|443)$", "", host) + path.rstrip("/") + query if host else page
        groups.setdefault(key, set()).add(best[1])
        rows.append((page, host, path, best[2], best[1], key))
    return sorted((*row[:4], row[4] or ("block" if groups[row[5]] - {None} == {"block"} else "allow")) for row in rows)


def test_all_pages(spark, data_root):
    tables = f"{data_root}/sf0.1"
    pages = spark.read.parquet(f"{tables}/pages.parquet")
    got = url_filter.page_url_verdicts(spark, tables).select("page_id", "host", "path", "rule", "verdict")
    assert sorted(map(tuple, got.collect())) == plain_verdicts([(r["page_id"], r["url"]) for r in pages.select("page_id", "url").collect()])
