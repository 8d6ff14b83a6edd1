"""Identity keys, label splitting and the last gates of the generic path, on rows made for the tests."""

from pyspark.sql import functions as F

from jobintel.functions.text import split_title_location
from jobintel.functions.urls import url_key
from jobintel.operators import generic


def test_the_key_of_a_key_is_the_key(spark):
    expected = {"HTTPS://A.example/Jobs/;p/": "https://a.example/Jobs", "/a;p/": "/a;p", "/a ?q=1": "/a",
                "https://a.example/a;p/": "https://a.example/a", "https://a.example/b;x;y /": "https://a.example/b",
                "https://a.example ?q": "https://a.example", "#apply": None, "///": None, " ": None,
                "MAILTO:Me@a.example": "MAILTO:Me@a.example", "https://a.example/" + ";" * 60 + "x/y":
                "https://a.example/" + ";" * 60 + "x/y"}
    df = spark.createDataFrame([(link,) for link in expected], "link string")
    rows = df.withColumn("key", url_key("link")).withColumn("again", url_key("key")).collect()
    assert {r["link"]: r["key"] for r in rows} == expected
    assert all(r["key"] == r["again"] for r in rows)


def test_labels_split_at_the_listed_separators_only(spark):
    expected = {"Data Engineer (Berlin)": ("Data Engineer", "Berlin"),
                "Engineer, Storage - London": ("Engineer Storage", "London"),
                "Engineer \u00b7 Oslo": ("Engineer", "Oslo"), "Engineer\u00b7Oslo": ("Engineer\u00b7Oslo", None),
                "Engineer \u2014 Oslo": ("Engineer \u2014 Oslo", None), "Engineer\u2022Oslo": ("Engineer", "Oslo")}
    title, place = split_title_location("label")
    df = spark.createDataFrame([(label,) for label in expected], "label string")
    assert {r["label"]: (r["t"], r["p"]) for r in
            df.select("label", title.alias("t"), place.alias("p")).collect()} == expected


def test_a_heading_that_cleans_to_nothing_still_replaces_the_title(spark):
    rows = spark.createDataFrame([(1, "2026-01-01", "a", "Engineer"), (2, "2026-01-01", "b", "Engineer"),
                                  (3, "2026-01-01", "c", "Engineer")], "id int, run_date string, link string, title string")
    headings = spark.createDataFrame([("2026-01-01", "a", " - "), ("2026-01-01", "b", "  ")],
                                     "run_date string, link string, heading string")
    got = generic.heading_override(rows, headings).orderBy("id").collect()
    assert [(r["title"], r["from_heading"]) for r in got] == [("", True), ("Engineer", False), ("Engineer", False)]


def test_the_last_gate_drops_product_titles_of_a_non_technical_kind(spark):
    about = "data platform api engineering for machine learning and data governance"
    rows = [(1, "Data Engineer", about, "detail"), (2, "Product Marketing Manager", about, "keep"),
            (3, "Data Engineer", "", "keep"), (4, "Gardener", about, "keep")]
    df = spark.createDataFrame(rows, "id int, title string, description string, decision string")
    df = df.withColumns({"company": F.lit("Acme"), "location": F.lit(None).cast("string")})
    assert sorted(r["id"] for r in generic.final_gate(df).collect()) == [1, 3]


def test_an_anchor_without_a_link_is_judged_by_its_text(spark):
    df = spark.createDataFrame([(None, "Data Engineer"), (None, None)], "link string, anchor_text string")
    assert [r[0] for r in df.select(generic.is_job_anchor()).collect()] == [True, False]


def test_volume_alerts_count_repeats_and_list_silent_companies(spark):
    from jobintel.operators.postings import volume_alerts
    found = spark.createDataFrame([("r1", "A", "Data Engineer")] * 3 + [("r1", "B", "Data Engineer")] * 301
                                  + [("r2", "B", "Data Engineer")] * 300 + [("r1", "A", "About us")],
                                  "run_date string, company string, title string")
    captures = spark.createDataFrame([("r1", "A"), ("r1", "A"), ("r1", "B"), ("r2", "B"), ("r2", "A"), ("r1", "X")],
                                     "run_date string, company string")
    sources = spark.createDataFrame([("A", 2), ("B", None)], "company string, harvest_cap int")
    got = sorted(tuple(r) for r in volume_alerts(found, captures, sources).collect())
    assert got == [("r1", "A", 3, 2, "warn"), ("r1", "B", 301, 300, "warn"), ("r2", "A", 0, 2, "ok"),
                   ("r2", "B", 300, 300, "ok")]
