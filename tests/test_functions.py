"""Column functions on small hand-built rows, including odd values."""

import datetime as dt
import re

from pyspark.sql import functions as F

from hearth.functions import arrays, derive, measures, text


def one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr(F.col("v")).alias("r")).first()["r"]


def test_clean_text_tokens_and_whitespace(spark):
    assert one(spark, text.clean_text, " N/A ") is None
    assert one(spark, text.clean_text, "\t") == ""
    assert one(spark, text.clean_text, "null\n") == "null"
    assert one(spark, text.clean_text, "  Ring\t\tRoad \r\n West ") == "Ring Road West"
    assert one(spark, text.clean_text, "riverton") == "riverton"
    assert one(spark, text.clean_text, "a b") == "a b"
    assert one(spark, text.clean_text, None) is None


def test_clean_text_is_idempotent(spark):
    # The exception is text that only becomes a null token through whitespace cleaning: a lone
    # tab gives '' and 'null' plus a newline gives 'null' on the first pass (the token test runs
    # first), and NULL on the second.
    values = [(" a  b ",), ("NONE",), ("x\ny",), (" na ",), (None,)]
    df = spark.createDataFrame(values, "v string")
    once = df.select(text.clean_text("v").alias("v"))
    twice = once.select(text.clean_text("v").alias("v"))
    assert once.collect() == twice.collect()
    odd = spark.createDataFrame([("\t",), ("null\n",)], "v string").select(text.clean_text("v").alias("v"))
    assert [r["v"] for r in odd.collect()] == ["", "null"]
    assert [r[0] for r in odd.select(text.clean_text("v")).collect()] == [None, None]


def test_url_address_description_title(spark):
    assert one(spark, lambda c: text.clean_url(text.clean_text(c)), " https://homes.example/ p/7 ") == \
        "https://homes.example/p/7"
    assert one(spark, text.clean_address, "Ring Road , West") == "Ring Road, West"
    assert one(spark, text.clean_address, "Park ,Town") == "Park,Town"
    assert one(spark, text.clean_description, "a<br />b<BR><b>c</b>") == "a b<BR><b>c</b>"
    assert one(spark, text.clean_description, "end<br/>") == "end "
    assert one(spark, text.title_case, "SEMI-FURNISHED") == "Semi-furnished"
    assert one(spark, text.title_case, "NORTH-EAST") == "North-east"


def test_to_long(spark):
    cases = {"42": 42, "-1": -1, "+7": 7, "2.5": None, "123.5": None, "> 10": None, "Ground": None,
             "G": None, "n/a": None, "99999999999999999999": None}
    for value, expected in cases.items():
        assert one(spark, text.to_long, value) == expected, value


def test_decode_string_array(spark):
    assert one(spark, arrays.decode_string_array, '["Lift"," Lift ","na",null,"Gym"]') == ["Lift", "Gym"]
    assert one(spark, arrays.decode_string_array, "Lift, Gym") == ["Lift, Gym"]
    assert one(spark, arrays.decode_string_array, "[]") == []
    assert one(spark, arrays.decode_string_array, '["Lift"], Gym') == ['["Lift"], Gym']
    assert one(spark, arrays.decode_string_array, None) is None
    assert one(spark, arrays.decode_string_array, '["PARK","Park","PARK"]') == ["PARK", "Park"]


def test_element_count_and_distinct(spark):
    df = spark.createDataFrame([(["a", "b", "a"],), (None,), ([],)], "v array<string>")
    rows = df.select(arrays.distinct_elements("v").alias("d"), arrays.element_count("v").alias("n")).collect()
    assert [r["d"] for r in rows] == [["a", "b"], None, []]
    assert [r["n"] for r in rows] == [3, 0, 0]


def test_area_unit_and_unit_price(spark):
    df = spark.createDataFrame([("120", "Sq-yrd"), ("900", "Sq-ft"), ("1,200", "sqft"), ("900", "SQFT")],
                               "a string, u string")
    assert [r[0] for r in df.select(derive.area_in_unit("a", "u")).collect()] == [None, 900.0, None, 900.0]
    df = spark.createDataFrame([(1_000_000, 0.0, 6000.0), (1_000_000, 3.0, None), (5, None, None)],
                               "p long, a double, f double")
    got = [r[0] for r in df.select(derive.unit_price("p", "a", "f")).collect()]
    assert got == [6000.0, 333333.33, None]


def test_coordinates_outliers_buckets(spark):
    df = spark.createDataFrame([(12.0, None), (95.0, None), (0.0, 0.0), (12.0, 77.0)], "la double, lo double")
    assert [r[0] for r in df.select(derive.usable_coordinates("la", "lo")).collect()] == [False, False, False, True]
    df = spark.createDataFrame([(6000.0, None), (400.0, 900.0), (6000.0, 12000.0), (6000.0, 900.0)],
                               "p double, a double")
    rows = df.select(derive.outlier_flag("p", "a").alias("f")).select(
        "f", derive.mask_outliers(F.lit(1.0), "f").alias("m")).collect()
    assert [r["f"] for r in rows] == [None, True, True, False]
    assert [r["m"] for r in rows] == [None, None, None, 1.0]
    prices = spark.createDataFrame([(4_999_999,), (5_000_000,), (100_000_000,)], "p long")
    labels = prices.select(derive.bucketize("p", derive.PRICE_EDGES, derive.PRICE_LABELS)).collect()
    assert [r[0] for r in labels] == ["<50L", "50L-1Cr", "10Cr+"]
    beds = spark.createDataFrame([(None,), (4,), (5,)], "b long")
    assert [r[0] for r in beds.select(derive.capped_label("b")).collect()] == ["Unknown", "4 BHK", "5+ BHK"]


def test_confidence_and_lower_median(spark):
    counts = spark.createDataFrame([(4,), (5,), (19,), (20,)], "n long")
    assert [r[0] for r in counts.select(derive.sample_confidence("n")).collect()] == ["Low", "Medium", "Medium", "High"]
    vals = spark.createDataFrame([(1,), (2,), (3,), (4,)], "v long")
    assert vals.agg(measures.median("v")).first()[0] == 2
    assert vals.agg(measures.mean("v")).first()[0] == 2.5
    halves = spark.createDataFrame([(1.00,), (1.01,)], "v double")
    assert halves.agg(measures.mean("v")).first()[0] == 1.01


def test_stale_flags_boundaries(spark):
    df = spark.createDataFrame([(30,), (31,), (None,)], "age int")
    assert [r[0] for r in df.select(F.col("age") > 30).collect()] == [False, True, None]


def test_exact_median_and_malformed_flag(spark):
    from hearth.operators.nested import parse_envelope
    from hearth.plans import fields
    from hearth.sources.files import fan_in
    vals = spark.createDataFrame([(g, v) for g in ("a", "b") for v in (1, 2, 3, 4)], "g string, v long")
    got = {r["g"]: r["m"] for r in vals.groupBy("g").agg(measures.median("v", exact=True).alias("m")).collect()}
    assert got == {"a": 2, "b": 2}
    pages = spark.createDataFrame([('{"resultList": [',), ("{}",), (None,)], "t string")
    flags = [r["bad"] for r in parse_envelope(pages, "t", fields.page_schema(), malformed_col="bad").collect()]
    assert flags == [True, False, False]
    assert fan_in([vals, vals]).count() == 16


def test_pages_with_odd_elements_and_stray_text(spark):
    from hearth.plans import bronze

    # Made-up pages: a text among the listings, and text after the page.
    pages = [("a", '{"resultList": [{"id": "1"}, "oops", {"id": "2"}]}'), ("b", '{"resultList": [{"id": "1"}, {"id": "2"}]} bye'), ("c", '{"resultList": [null, {"id": "3", "price": "x"}]}')]
    counts = bronze.page_counts(spark.createDataFrame(pages, "source_file_path string, raw_json string"))
    assert {tuple(r) for r in counts.collect()} == {("a", 3, 0), ("b", 1, 1), ("c", 2, 1)}


def test_mean_keeps_very_large_values(spark):
    from hearth.functions import measures

    df = spark.createDataFrame([(1, 1e21), (1, 1000.0), (2, 0.125), (2, 0.135), (3, None)], "g int, v double")
    got = {r["g"]: r["m"] for r in df.groupBy("g").agg(measures.mean("v").alias("m")).collect()}
    assert got == {1: (1e21 + 1000) / 2, 2: 0.13, 3: None}


def test_only_whole_json_counts(spark):
    from hearth.operators.nested import parse_envelope
    from hearth.plans import bronze, crawls, fields
    # Made-up pages: text after a stray bracket, and a string that holds a listing.
    pages = spark.createDataFrame([('{"resultList":[{"id":"1"}]}] junk',), ('{"resultList":[{"id":"2"}]} junk',),
                                   ('{"resultList":["{\\"id\\":\\"3\\"}",{"id":"4"},null,7]}',), ('{"resultList":[{"id":"5"}]}',)], "t string")
    ids = parse_envelope(pages, "t", fields.page_schema()).selectExpr("doc.resultList.id").collect()
    assert [r[0] for r in ids] == [None, None, [None, "4", None, None], ["5"]]
    counted = bronze.page_counts(pages.selectExpr("t as raw_json", "t as source_file_path")).collect()
    assert [(r["listing_rows"], r["null_listing_rows"]) for r in counted] == [(1, 1), (1, 1), (4, 1), (1, 0)]
    files = pages.selectExpr("t as content", "t as file_path", "timestamp'2026-05-01' as landed_at")
    assert [(r["raw_key"], r["listing_count"]) for r in crawls.schema_drift(files).collect()] == [("id", 2)]
    lists = spark.createDataFrame([('["Lift","Gym"]] junk',), ('["Lift","Gym"]',)], "t string").select(arrays.decode_string_array("t")).collect()
    assert [r[0] for r in lists] == [['["Lift","Gym"]] junk'], ["Lift", "Gym"]]


def test_patterns_run_only_on_text_they_change(spark):
    """Each kind of whitespace is still found, alone and in runs, and other text never gets to a pattern."""
    values = [f"a{space}b{space},c<br{space}/>d" for space in (" ", "  ", "\t", "\n", "\x0b", "\f", "\r", " \r\n", " ", "")]
    df = spark.createDataFrame([(v,) for v in values], "v string").select("v", *[f("v").alias(f.__name__) for f in (text.clean_text, text.clean_url, text.clean_address, text.clean_description)])
    space = r"[ \t\n\x0b\f\r]"
    for row in df.collect():
        assert row["clean_text"] == re.sub(space + "+", " ", row["v"])
        assert row["clean_url"] == re.sub(space, "", row["v"])
        assert row["clean_address"] == re.sub(space + "+,", ",", row["v"])
        assert row["clean_description"] == re.sub(space + "+", " ", re.sub(f"<br{space}*/?>", " ", row["v"]))
    plan = df._jdf.queryExecution().analyzed().toString()
    assert plan.count("regexp_replace(") and not re.search(r"(?<!THEN )(?<!THEN trim\()regexp_replace\(", plan)
