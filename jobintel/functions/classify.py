"""Classifiers and scores of a posting as Spark Column expressions.

All of them are ordered `when` chains, regex tests and array functions, so enrichment runs in one
narrow stage without a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobintel import config
from jobintel.config import TargetMarket
from jobintel.functions.text import alternation, col_of, contains_any, literal_or_regex


def _text(title, description) -> Column:
    desc = F.lit("") if description is None else F.coalesce(col_of(description), F.lit(""))
    return F.concat(F.coalesce(col_of(title), F.lit("")), F.lit(" "), desc)


def seniority(title) -> Column:
    """First level with one of its substrings in the lower-cased title, else Unknown."""
    t = F.lower(F.coalesce(col_of(title), F.lit("")))
    out = None
    for label, words in config.SENIORITY_LEVELS:
        cond = contains_any(t, words)
        out = F.when(cond, label) if out is None else out.when(cond, label)
    return out.otherwise(config.SENIORITY_DEFAULT)


FUNCTION_AI_RE = f"(?U)\\b(?:{alternation(config.FUNCTION_AI_TERMS)})\\b"


def job_function(title) -> Column:
    """AI/ML & Vector by whole word first, then the first function with a substring."""
    t = F.lower(F.coalesce(col_of(title), F.lit("")))
    out = F.when(t.rlike(FUNCTION_AI_RE), config.FUNCTION_AI_LABEL)
    for label, words in config.FUNCTION_SUBSTRINGS:
        out = out.when(contains_any(t, words), label)
    return out.otherwise(config.FUNCTION_DEFAULT)


def company_group(company) -> Column:
    """First market group with a member name inside the lower-cased company."""
    c = F.lower(F.trim(F.coalesce(col_of(company), F.lit(""))))
    out = None
    for label, names in config.COMPANY_GROUPS:
        cond = contains_any(c, names)
        out = F.when(cond, label) if out is None else out.when(cond, label)
    return out.otherwise(config.COMPANY_GROUP_DEFAULT)


def focus_labels(title, description) -> Column:
    """Every product-focus label with a substring in the lower-cased text, in fixed order."""
    txt = F.lower(_text(title, description))
    none = F.array().cast("array<string>")
    # Concatenated one-element arrays stay inside whole-stage codegen, unlike a lambda filter.
    return F.concat(*[F.when(contains_any(txt, kws), F.array(F.lit(label))).otherwise(none)
                      for label, kws in config.PRODUCT_FOCUS])


def primary_focus(labels) -> Column:
    return F.coalesce(F.try_element_at(col_of(labels), F.lit(1)), F.lit(config.PRODUCT_FOCUS_DEFAULT))


def _skill_map() -> Column:
    return F.create_map(*[F.lit(x) for kv in config.SKILL_ALIASES.items() for x in kv])


_PHRASES = [(k, v) for k, v in config.SKILL_ALIASES.items() if " " in k]


def skills(title, description=None) -> Column:
    """Up to fifteen distinct canonical skills in order of appearance.

    Tokens are word-bounded runs of ASCII letters, digits and + # . - /, looked up after
    lower-casing and stripping; multi-word aliases found in the text follow in dictionary order.
    """
    text = _text(title, description)
    tokens = F.regexp_extract_all(text, F.lit("(?U)" + config.SKILL_TOKEN_PATTERN), 1)
    skill_map = _skill_map()
    canon = F.transform(tokens, lambda t: F.try_element_at(
        skill_map, F.btrim(F.lower(t), F.lit(config.SKILL_TOKEN_STRIP))))
    found = F.array_distinct(F.filter(canon, lambda x: x.isNotNull()))
    low = F.lower(text)
    phrases = F.array_compact(F.array(*[F.when(F.contains(low, F.lit(p)), F.lit(s))
                                        for p, s in _PHRASES]))
    return F.slice(F.array_distinct(F.concat(found, phrases)), 1, config.MAX_SKILLS)


def round1(x) -> Column:
    """Round a double to one decimal by its exact binary value, ties to even."""
    return F.regexp_replace(F.format_number(col_of(x), 1), ",", "").cast("double")


def round_to(x, digits: int) -> Column:
    """Round a double to ``digits`` decimals by its exact binary value, ties to even."""
    return F.regexp_replace(F.format_number(col_of(x), digits), ",", "").cast("double")


def relevancy(skill_list, focus, location, description, seniority_label,
              market: TargetMarket = config.DEFAULT_MARKET) -> Column:
    """Six-part weighted fit to the target market, held within 0..100, one decimal."""
    sk = F.coalesce(col_of(skill_list), F.array().cast("array<string>"))
    n_target = F.size(F.array_intersect(sk, F.array(*[F.lit(s) for s in market.skills])))
    loc = F.lower(F.coalesce(col_of(location), F.lit("")))
    desc = F.lower(F.coalesce(col_of(description), F.lit("")))
    weights = F.create_map(*[F.lit(x) for kv in market.seniority_weights.items() for x in kv])
    sen_w = F.coalesce(F.try_element_at(weights, F.coalesce(col_of(seniority_label), F.lit(""))),
                       F.lit(market.seniority_default_weight))
    hits = F.lit(0)
    for phrase in market.phrases:
        hits = hits + F.when(F.contains(desc, F.lit(phrase)), 1).otherwise(0)
    score = F.lit(0.0) + F.lit(market.skill_weight) * n_target.cast("double")
    score = score + F.when(F.coalesce(col_of(focus), F.lit("")).isin(list(market.focus_labels)),
                           F.lit(market.focus_weight)).otherwise(F.lit(0.0))
    score = score + F.when(contains_any(loc, list(market.countries)),
                           F.lit(market.country_weight)).otherwise(F.lit(0.0))
    score = score + F.lit(market.seniority_weight) * sen_w
    score = score + F.when(F.arrays_overlap(sk, F.array(*[F.lit(s) for s in market.ai_skills])),
                           F.lit(market.ai_weight)).otherwise(F.lit(0.0))
    score = score + F.when(desc != "", F.lit(market.signal_weight) *
                           F.least(hits, F.lit(market.max_signals)).cast("double")).otherwise(F.lit(0.0))
    return round1(F.least(F.greatest(score, F.lit(0.0)), F.lit(100.0)))


def trend(title, description, seniority_label) -> Column:
    """Sum of topic signals in the lower-cased text plus a seniority signal, capped at 10."""
    txt = F.lower(_text(title, description))
    s = F.lit(0.0)
    for pattern, weight in config.TREND_SIGNALS:
        s = s + F.when(literal_or_regex(txt, pattern), F.lit(weight)).otherwise(F.lit(0.0))
    s = s + F.when(F.coalesce(col_of(seniority_label), F.lit("")).isin(config.TREND_SENIOR_LEVELS),
                   F.lit(config.TREND_SENIOR_WEIGHT)).otherwise(F.lit(0.0))
    return round1(F.least(s, F.lit(config.TREND_CAP)))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) of the classifier jobs over the view ``snapshot_rows``, built from the
# same rule lists; tests compare each job with its statement.
# ---------------------------------------------------------------------------------------------

def _sql_str(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def _sql_any(expr: str, words) -> str:
    return "(" + " OR ".join(f"contains({expr}, {_sql_str(w)})" for w in words) + ")"


def _sql_first_match(expr: str, levels, default: str) -> str:
    arms = " ".join(f"WHEN {_sql_any(expr, words)} THEN {_sql_str(label)}" for label, words in levels)
    return f"CASE {arms} ELSE {_sql_str(default)} END"


_SQL_TITLE = "lower(coalesce(title, ''))"
_SQL_TEXT = "lower(coalesce(title, '') || ' ' || coalesce(description, ''))"
_SQL_SENIORITY = _sql_first_match(_SQL_TITLE, config.SENIORITY_LEVELS, config.SENIORITY_DEFAULT)

SENIORITY_SQL = f"SELECT file_name, line_no, title, {_SQL_SENIORITY} AS seniority FROM snapshot_rows"

COMPANY_GROUP_SQL = f"""
SELECT file_name, line_no, company,
       {_sql_first_match("lower(trim(coalesce(company, '')))", config.COMPANY_GROUPS,
                         config.COMPANY_GROUP_DEFAULT)} AS company_group
FROM snapshot_rows
"""

_SQL_FOCUS_LABELS = ("list_filter([" + ", ".join(
    f"CASE WHEN {_sql_any(_SQL_TEXT, words)} THEN {_sql_str(label)} END"
    for label, words in config.PRODUCT_FOCUS) + "], lambda x: x IS NOT NULL)")

PRODUCT_FOCUS_SQL = f"""
SELECT file_name, line_no, coalesce(labels[1], {_sql_str(config.PRODUCT_FOCUS_DEFAULT)}) AS product_focus,
       labels AS focus_labels
FROM (SELECT file_name, line_no, {_SQL_FOCUS_LABELS} AS labels FROM snapshot_rows)
"""

TREND_SCORE_SQL = f"""
SELECT file_name, line_no,
       round_even(least({" + ".join(
           f"CASE WHEN regexp_matches({_SQL_TEXT}, {_sql_str(p)}) THEN {w} ELSE 0.0 END"
           for p, w in config.TREND_SIGNALS)}
             + CASE WHEN {_SQL_SENIORITY} IN ({", ".join(_sql_str(s) for s in config.TREND_SENIOR_LEVELS)})
                    THEN {config.TREND_SENIOR_WEIGHT} ELSE 0.0 END, {config.TREND_CAP}), 1) AS trend_score
FROM snapshot_rows
"""

JOB_FUNCTION_SQL = f"""
SELECT file_name, line_no, title,
       CASE WHEN regexp_matches({_SQL_TITLE}, '\\b(' || {_sql_str("|".join(config.FUNCTION_AI_TERMS))} || ')\\b')
            THEN {_sql_str(config.FUNCTION_AI_LABEL)}
            {" ".join(f"WHEN {_sql_any(_SQL_TITLE, words)} THEN {_sql_str(label)}"
                      for label, words in config.FUNCTION_SUBSTRINGS)}
            ELSE {_sql_str(config.FUNCTION_DEFAULT)} END AS function
FROM snapshot_rows
"""

REFERENCE_SQL = {
    "seniority": SENIORITY_SQL,
    "company_group": COMPANY_GROUP_SQL,
    "product_focus": PRODUCT_FOCUS_SQL,
    "trend_score": TREND_SCORE_SQL,
    "job_function": JOB_FUNCTION_SQL,
}
