"""Title and text rules as Spark Column expressions.

White space follows Python's notion of it (Unicode spaces plus the ASCII separators 0x1C-0x1F),
word boundaries treat letters of every script as word characters, and case-insensitive matching
is Unicode-aware, so the rules behave the same on non-ASCII titles as on English ones.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobintel import config

# One white-space character, and its run.
WS = r"[\s\x{1c}-\x{1f}]"
WS_RUN = f"(?U){WS}+"
# The same characters one by one.
SPACES = "".join(map(chr, [*range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
                           0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))


def regex_escape(text: str) -> str:
    """Quote every non-alphanumeric character so the text matches literally in Java regex."""
    return "".join(c if c.isalnum() or c == " " else "\\" + c for c in text)


def alternation(words: list[str]) -> str:
    return "|".join(regex_escape(w) for w in words)


def words_pattern(words: list[str]) -> str:
    """Whole-word, case-insensitive pattern for a word list."""
    return f"(?iU)\\b(?:{alternation(words)})\\b"


PLACE_RE = words_pattern(config.PLACE_WORDS)
ROLE_RE = words_pattern(config.ROLE_WORDS)
NAV_RE = words_pattern(config.TITLE_NAV_WORDS)
WORK_MODE_SUFFIX_RE = r"(?iU)\((?:remote|hybrid)[^)]+\)\s*$"
LEADING_BULLET_RE = r"(?U)^[\-•\*]\s*"
FINAL_PAREN_RE = r"(?U)\(([^)]+)\)\s*$"
# Between the parts of a label: wide gaps, spaced dashes, bars and dots, bullets and commas.
LABEL_SPLIT_RE = f"(?U){WS}{{2,}}| [-–|·] |•|,"
NON_TECH_PRODUCT_RE = "(?U)" + "|".join(config.NON_TECH_PRODUCT_PATTERNS)


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out a single time for each row, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def empty_to_null(value: Column) -> Column:
    return once(value, lambda v: F.when(v != "", v))


def pystrip(c) -> Column:
    """Remove leading and trailing white space."""
    return F.btrim(col_of(c), F.lit(SPACES))


def lstrip(c) -> Column:
    """Remove leading white space; what is left is '' for blank text of any length, which is quick to tell."""
    return F.ltrim(col_of(c), F.lit(SPACES))


def collapse_ws(c) -> Column:
    """Collapse every white-space run to one space and trim."""
    return F.btrim(F.regexp_replace(col_of(c), WS_RUN, " "), F.lit(" "))


def blank_to_null(c) -> Column:
    """NULL for NULL or white-space-only text, the text itself otherwise."""
    c = col_of(c)
    return F.when(lstrip(c) != "", c)


def contains_any(c, words: list[str]) -> Column:
    """True when the text holds one of the substrings; NULL text holds none."""
    c = F.coalesce(col_of(c), F.lit(""))
    out = F.lit(False)
    for w in words:
        out = out | F.contains(c, F.lit(w))
    return out


def clean_title(c) -> Column:
    """Remove navigation words, a work-mode suffix and a leading bullet; cut to 240 characters."""
    t = collapse_ws(c)
    t = F.regexp_replace(t, NAV_RE, "")
    t = pystrip(F.regexp_replace(t, WORK_MODE_SUFFIX_RE, ""))
    t = F.regexp_replace(t, LEADING_BULLET_RE, "")
    return F.substring(F.btrim(t, F.lit(" -:,.|")), 1, config.TITLE_MAX_CHARS)


def split_title_location(c) -> tuple[Column, Column]:
    """Split a label into (title, location) by the first rule that applies.

    1. a final parenthesis is the location;
    2. split on separators; with two or more parts, the last is the location when it holds a
       place word or has at most four words;
    3. text from the first place word onward is the location;
    4. otherwise there is no location.
    """
    from_place = f"(?s){PLACE_RE}.*$"

    def first_rule(in_parens, in_last_part, in_tail, none) -> Column:
        def unless_in_parens(label: Column) -> Column:
            parts = F.filter(F.transform(F.split(label, LABEL_SPLIT_RE), pystrip), lambda p: p != "")
            return F.when(label.rlike(FINAL_PAREN_RE), in_parens(label)).otherwise(
                once(parts, lambda parts: by_parts(label, parts)))

        def by_parts(label: Column, parts: Column) -> Column:
            last = F.element_at(parts, -1)
            place_last = (F.size(parts) >= 2) & (last.rlike(PLACE_RE) | (F.size(F.split(last, WS_RUN)) <= 4))
            return (F.when(place_last, in_last_part(parts))
                    .when(label.rlike(PLACE_RE), in_tail(label)).otherwise(none(label)))

        return pystrip(once(pystrip(F.translate(col_of(c), "\r\n", "  ")), unless_in_parens))

    title = first_rule(lambda label: F.regexp_replace(label, FINAL_PAREN_RE, ""),
                       lambda parts: F.array_join(F.slice(parts, 1, F.size(parts) - 1), " "),
                       lambda label: F.regexp_replace(label, from_place, ""), lambda label: label)
    place = first_rule(lambda label: F.regexp_extract(label, FINAL_PAREN_RE, 1),
                       lambda parts: F.element_at(parts, -1),
                       lambda label: F.regexp_extract(label, from_place, 0), lambda label: F.lit(None).cast("string"))
    return title, empty_to_null(place)


def has_role_word(c) -> Column:
    """True when the title holds one of the role words as a whole word."""
    return F.coalesce(col_of(c).rlike(ROLE_RE), F.lit(False))


def is_non_tech_product(title) -> Column:
    """True for a product title of a non-technical kind."""
    low = F.lower(F.coalesce(col_of(title), F.lit("")))
    return F.contains(low, F.lit("product")) & low.rlike(NON_TECH_PRODUCT_RE)


def lacks_tech_keyword(description) -> Column:
    low = F.lower(F.coalesce(col_of(description), F.lit("")))
    return ~contains_any(low, config.PRODUCT_TECH_KEYWORDS)


def product_role_drop(title, description) -> Column:
    """True for a product title that is non-technical or whose description has no tech keyword."""
    low = F.lower(F.coalesce(col_of(title), F.lit("")))
    is_product = F.contains(low, F.lit("product"))
    return is_product & (low.rlike(NON_TECH_PRODUCT_RE) | lacks_tech_keyword(description))


def keyword_score(title, description, company=None) -> Column:
    """Harvest-time topic score: 3 per topic pattern found, plus the company bonus."""
    desc = F.lit("") if description is None else F.coalesce(col_of(description), F.lit(""))
    text = F.lower(F.concat(F.coalesce(col_of(title), F.lit("")), F.lit(" "), desc))
    score = F.lit(0)
    for pattern in config.HARVEST_TOPIC_PATTERNS:
        score = score + F.when(guarded_rlike(text, pattern), config.HARVEST_TOPIC_POINTS).otherwise(0)
    if company is not None:
        who, word = config.HARVEST_COMPANY_BONUS
        comp = F.lower(F.coalesce(col_of(company), F.lit("")))
        bonus = F.contains(comp, F.lit(who)) & F.contains(text, F.lit(word))
        score = score + F.when(bonus, 1).otherwise(0)
    return score.cast("int")


_LITERAL_ALTERNATION = re.compile(r"^[a-z0-9 \-]+(\|[a-z0-9 \-]+)*$")


def literal_or_regex(c, pattern: str) -> Column:
    """``c`` matches ``pattern``; an alternation of plain words is tested as substrings."""
    if _LITERAL_ALTERNATION.match(pattern):
        return contains_any(c, pattern.split("|"))
    return col_of(c).rlike(pattern)


def guarded_rlike(c, pattern: str) -> Column:
    """Unicode-aware ``rlike`` of a word pattern, tried only when its literal core occurs.

    The core is the pattern without its word boundaries; a substring test is far cheaper than a
    regex scan of a long description and rules out most rows.
    """
    core = pattern.replace("\\b", "")
    regex = col_of(c).rlike("(?U)" + pattern)
    if re.fullmatch(r"[a-z0-9 ]+", core):
        return F.when(F.contains(col_of(c), F.lit(core)), regex).otherwise(F.lit(False))
    return regex


def word_count(c) -> Column:
    return once(pystrip(F.coalesce(col_of(c), F.lit(""))),
                lambda s: F.when(s == "", 0).otherwise(F.size(F.split(s, WS_RUN))))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB) of the title-filter jobs over the view ``snapshot_rows``, built from the
# same rule lists; tests compare each job with its statement.
# ---------------------------------------------------------------------------------------------

def _sql_str(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def _sql_any(expr: str, words) -> str:
    return "(" + " OR ".join(f"contains({expr}, {_sql_str(w)})" for w in words) + ")"


ROLE_TITLE_FILTER_SQL = f"""
SELECT file_name, line_no, title,
       coalesce(regexp_matches(title, {_sql_str("\\b(" + "|".join(config.ROLE_WORDS) + ")\\b")}, 'i'),
                false) AS keep
FROM snapshot_rows
"""

PRODUCT_ROLE_FILTER_SQL = f"""
SELECT file_name, line_no,
       contains(t, 'product')
       AND (regexp_matches(t, {_sql_str("|".join(config.NON_TECH_PRODUCT_PATTERNS))})
            OR NOT {_sql_any("d", config.PRODUCT_TECH_KEYWORDS)}) AS "drop"
FROM (SELECT file_name, line_no, lower(coalesce(title, '')) AS t,
             lower(coalesce(description, '')) AS d FROM snapshot_rows)
"""

KEYWORD_SCORE_SQL = f"""
SELECT file_name, line_no,
       CAST({" + ".join(f"CASE WHEN regexp_matches(t, {_sql_str(p)}) THEN {config.HARVEST_TOPIC_POINTS} ELSE 0 END"
                        for p in config.HARVEST_TOPIC_PATTERNS)}
            + CASE WHEN contains(c, {_sql_str(config.HARVEST_COMPANY_BONUS[0])})
                        AND contains(t, {_sql_str(config.HARVEST_COMPANY_BONUS[1])}) THEN 1 ELSE 0 END
            AS INTEGER) AS keyword_score
FROM (SELECT file_name, line_no, lower(coalesce(title, '') || ' ' || coalesce(description, '')) AS t,
             lower(coalesce(company, '')) AS c FROM snapshot_rows)
"""

REFERENCE_SQL = {
    "role_title_filter": ROLE_TITLE_FILTER_SQL,
    "product_role_filter": PRODUCT_ROLE_FILTER_SQL,
    "keyword_score": KEYWORD_SCORE_SQL,
}
