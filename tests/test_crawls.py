"""Pages to fetch again and schema drift on made-up pages."""

import datetime as dt
import json

import pytest

from hearth.plans import crawls

NIGHTS = [dt.datetime(2026, 5, day, 2) for day in range(1, 7)]
LISTED = json.dumps({"resultList": [{"id": "1"}]}, indent=1)

# Made-up crawl results: (night, folder and name, content).
FILES = [
    (0, "a/page_0001.json", LISTED), (1, "a/page_1.json", ""), (2, "a/failed_pages.txt", " 1 \n001\r\nbad 1\n9\n\n-3"),
    (0, "a/page_2.json", "{}"), (1, "a/page_2.json", LISTED),
    (3, "a/page_0003.json", LISTED), (3, "a/late/failed_pages.txt", "3"),
    (4, "a/page_4.json", '{"resultList": [null]}'), (4, "a/again/failed_pages.txt", "4"),
    (5, "b/page_1.json", LISTED + " stray"), (5, "elsewhere/page_1.json", "{}"), (5, "a/page_5.json.bak", "{}"),
]


@pytest.fixture(scope="module")
def files(spark):
    rows = [(f"/in/{path.replace('/', f'/{night}/', 1)}", path.rsplit("/", 1)[1], len(text), NIGHTS[night], text) for night, path, text in FILES]
    return spark.createDataFrame(rows, "file_path string, file_name string, file_size long, landed_at timestamp, content string")


def test_pages_to_fetch(spark, files):
    sources = spark.createDataFrame([("src_a", "/in/a/"), ("src_b", "/in/b/")], "source_name string, landing_uri string")
    got = sorted(tuple(r) for r in crawls.pages_to_fetch(crawls.page_attempts(files, sources)).collect())
    assert got == [
        ("src_a", 1, "not delivered", NIGHTS[2], 2, NIGHTS[0]),
        ("src_a", 4, "no listings", NIGHTS[4], 2, None),
        ("src_a", 9, "not delivered", NIGHTS[2], 1, None),
        ("src_b", 1, "no listings", NIGHTS[5], 1, None),
    ]


def test_schema_drift(spark):
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    pages = [
        ("/1", NIGHTS[1], '{"resultList": [{"id": "1", "price": 5, "new": {"a": 1}}, {"id": 7, "price": 1.5e3, "ID": null}, null, "x", {}]}'),
        ("/2", NIGHTS[0], '{"resultList": [{"id": "2", "id": "3", "amenities": ["x"], "imgCt": true, "allImgPath": []}]}'),
        ("/3", NIGHTS[0], '{"resultList": [{"id": "9"}]} stray'), ("/4", NIGHTS[0], "{}"),
    ]
    df = spark.createDataFrame(pages, "file_path string, landed_at timestamp, content string")
    got = sorted(tuple(r) for r in crawls.schema_drift(df).collect())
    assert got == sorted([
        ("id", "string", "string", 2, 2, NIGHTS[0]), ("id", "number", "string", 1, 1, NIGHTS[1]),
        ("price", "number", "number", 2, 1, NIGHTS[1]), ("new", "object", None, 1, 1, NIGHTS[1]), ("ID", "null", None, 1, 1, NIGHTS[1]),
        ("amenities", "array", "string", 1, 1, NIGHTS[0]), ("imgCt", "boolean", "number", 1, 1, NIGHTS[0]),
        ("allImgPath", "array", "array", 1, 1, NIGHTS[0])])
