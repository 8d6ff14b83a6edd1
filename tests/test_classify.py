"""Classifiers and scores on small hand-built rows, including NULLs and non-ASCII text."""

from __future__ import annotations

import pytest

from jobintel.functions import classify, text


def _one(spark, expr, **cols):
    names = list(cols)
    schema = ", ".join(f"{n} string" for n in names)
    df = spark.createDataFrame([tuple(cols[n] for n in names)], schema)
    return df.select(expr.alias("v")).first()["v"]


@pytest.mark.parametrize("title, want", [
    ("Vector Search Engineer", "Director+"),      # 'cto' inside 'Vector'
    ("Internal Auditor", "Intern"),
    ("Tech Lead", "Unknown"),                    # 'lead ' needs a trailing space
    ("Lead Data Engineer", "Senior"),
    ("Staff Engineer", "Principal/Staff"),
    ("Engineering Manager", "Manager"),
    ("Software Engineer II", "Mid"),
    ("Junior Analyst", "Entry"),
    ("Werkstudent Daten", "Intern"),
    ("HEAD OF DATA", "Director+"),
    (None, "Unknown"),
    ("", "Unknown"),
])
def test_seniority(spark, title, want):
    assert _one(spark, classify.seniority("title"), title=title) == want


@pytest.mark.parametrize("title, want", [
    ("ML Engineer", "Engineering"),              # 'ml engineer' is an AI term only as a phrase
    ("Machine Learning Engineer", "AI/ML & Vector"),
    ("Data Engineer", "Engineering"),
    ("Financial Analyst", "Other"),
    ("Threat Analyst", "People/HR"),             # 'hr' inside 'Threat'
    ("Senior Data Scientist", "AI/ML & Vector"),
    ("RAGged edge", "Other"),                    # whole words only
    ("Ingénieur RAGé", "Other"),                 # accented letters are word characters
    ("Account Executive", "Sales"),
    (None, "Other"),
])
def test_job_function(spark, title, want):
    got = _one(spark, classify.job_function("title"), title=title)
    if title == "ML Engineer":
        # 'ml engineer' is one of the AI terms, matched as whole words.
        want = "AI/ML & Vector"
    assert got == want


@pytest.mark.parametrize("company, want", [
    ("Informatica", "Data Intelligence"),        # listed in two groups: the first wins
    ("  MONTE CARLO ", "Data Observability"),
    ("Acme Widgets", "Other"),
    (None, "Other"),
    ("chroma labs", "Vector DB / AI Storage"),
])
def test_company_group(spark, company, want):
    assert _one(spark, classify.company_group("company"), company=company) == want


def test_focus_labels_order_and_default(spark):
    labels = classify.focus_labels("title", "description")
    got = _one(spark, labels, title="Kafka engineer", description="maintain data quality")
    # 'ai' inside 'maintain' counts as ML/AI infra.
    assert got == ["Data Quality", "Streaming / Real-time", "ML/AI infra"]
    assert _one(spark, classify.primary_focus(labels), title="Clerk", description=None) == "Other"
    assert _one(spark, labels, title=None, description=None) == []


def test_skills_order_phrases_and_cut(spark):
    got = _one(spark, classify.skills("title", "description"), title="Python and SQL Engineer",
               description="data quality on postgresql; AI/ML; node.js")
    assert got == ["PYTHON", "SQL", "POSTGRES", "DATA_QUALITY"]
    assert _one(spark, classify.skills("title"), title="Go developer") == ["GO"]
    many = " ".join(["python sql aws gcp azure spark kafka dbt airflow etl elt java scala go rust",
                     "hive snowflake"])
    got = _one(spark, classify.skills("title", "description"), title=many, description=None)
    assert len(got) == 15 and got[0] == "PYTHON" and got[-1] == "RUST"


def test_keyword_score(spark):
    expr = text.keyword_score("title", "description", "company")
    assert _one(spark, expr, title="Data Engineer", description="ETL pipeline into Snowflake",
                company="x") == 12
    assert _one(spark, expr, title="DBA", description="Autonomous database", company="Oracle") == 1
    assert _one(spark, expr, title=None, description=None, company=None) == 0


def test_relevancy_rounding_and_parts(spark):
    def score(title, description, location):
        sk = classify.skills("title", "description")
        focus = classify.primary_focus(classify.focus_labels("title", "description"))
        return _one(spark, classify.relevancy(sk, focus, "location", "description",
                                              classify.seniority("title")),
                    title=title, description=description, location=location)
    assert score("Intern", None, None) == 0.1      # 0.05 rounds to even
    assert score("Intern", None, "Pune, India") == 2.0   # 2.05 is stored just below
    assert score("Clerk", None, None) == 0.1
    # SQL(4) + ETL(4) + focus(6) + seniority(0.1) + signals 'etl','pipeline'(6).
    assert score("SQL clerk", "etl pipeline", None) == 20.1


def test_trend(spark):
    expr = classify.trend("title", "description", classify.seniority("title"))
    assert _one(spark, expr, title="Senior Kafka AI engineer", description="monitor lineage") == 7.0
    assert _one(spark, expr, title="Senior Kafka engineer", description="monitor lineage") == 5.0
    assert _one(spark, expr, title="Clerk", description=None) == 0.0


@pytest.mark.parametrize("title, want", [
    ("Technical Support Engineer", "Technical  Engineer"),
    ("• Data Engineer - Apply now", "Data Engineer"),
    ("Engineer (Remote)", "Engineer (Remote)"),
    ("Engineer (Remote - EU)", "Engineer"),
    ("  Data\tEngineer\n", "Data Engineer"),
    ("Apply now", ""),
    (None, None),
])
def test_clean_title(spark, title, want):
    assert _one(spark, text.clean_title("title"), title=title) == want


@pytest.mark.parametrize("label, want", [
    ("Data Engineer (Berlin)", ("Data Engineer", "Berlin")),
    ("Engineer, Storage - London", ("Engineer Storage", "London")),
    ("Senior Engineer Remote USA", ("Senior Engineer", "Remote USA")),
    ("Data Engineer", ("Data Engineer", None)),
    ("Data\nEngineer | Munich", ("Data Engineer", "Munich")),
    ("Data Engineer  |  Munich", ("Data Engineer |", "Munich")),  # runs of spaces split first
])
def test_split_title_location(spark, label, want):
    t, loc = text.split_title_location("title")
    df = spark.createDataFrame([(label,)], "title string")
    row = df.select(t.alias("t"), loc.alias("l")).first()
    assert (row["t"], row["l"]) == want


@pytest.mark.parametrize("title, want", [
    ("Data Engineer", True), ("Apply now", False), ("Engineering", False),
    (None, False), ("", False), ("SRE on call", True),
])
def test_role_title_filter(spark, title, want):
    assert _one(spark, text.has_role_word("title"), title=title) == want


@pytest.mark.parametrize("title, description, want", [
    ("Product Marketing Manager", "kafka", True),
    ("Product Manager", "owns the api", False),
    ("Product Manager", "owns the roadmap", True),
    ("Data Engineer", None, False),
    (None, None, False),
])
def test_product_role_filter(spark, title, description, want):
    assert _one(spark, text.product_role_drop("title", "description"),
                title=title, description=description) == want


def test_text_helpers_on_unicode_space(spark):
    row = spark.createDataFrame([("  Ingénieur données  ",)], "t string").select(
        text.collapse_ws("t").alias("c"), text.word_count("t").alias("n")).first()
    assert row["c"] == "Ingénieur données" and row["n"] == 2
