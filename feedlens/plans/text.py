"""Text-cleaning jobs over the labelled posts: each step alone and the full cleaning.

Each job reads ``labelled_posts`` and returns ``(item_id, input, output)`` with
one row per post (repeated rows kept). The ``*_SQL`` constants state the same
results in DuckDB SQL over a view named ``labelled_posts``; the tests compare
the two.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions import text as tx
from feedlens.sources.tables import read_table


def _apply(spark: SparkSession, data_dir: str, fn) -> DataFrame:
    posts = read_table(spark, data_dir, "labelled_posts")
    return posts.select("item_id", F.col("sentiment_text").alias("input"), fn(F.col("sentiment_text")).alias("output"))


def text_apostrophes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _apply(spark, data_dir, tx.remove_apostrophes)


def text_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return _apply(spark, data_dir, tx.remove_tags)


def text_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _apply(spark, data_dir, tx.remove_mentions)


def text_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return _apply(spark, data_dir, tx.remove_links)


def text_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    return _apply(spark, data_dir, tx.replace_symbols)


def text_spaces(spark: SparkSession, data_dir: str) -> DataFrame:
    return _apply(spark, data_dir, tx.collapse_spaces)


def text_short_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return _apply(spark, data_dir, tx.keep_long_tokens)


def text_digit_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return _apply(spark, data_dir, tx.keep_letter_tokens)


def text_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    return _apply(spark, data_dir, tx.shrink_repeats)


def text_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    return _apply(spark, data_dir, tx.normalize)


# ---------------------------------------------------------------------------
# The same rules in DuckDB SQL. DuckDB's regular expressions have no
# back-references, so the repeat gate is spelled out over the 26 letters and
# runs are collapsed by comparing each character with the one before it.

_DOUBLES = "|".join(c + c for c in string.ascii_lowercase)
_TRIPLES = "|".join(c * 3 for c in string.ascii_lowercase)
REPEAT_GATE_RE2 = f"(?:{_DOUBLES})(?:{_DOUBLES})|{_TRIPLES}"


def _sql_tags(x: str) -> str:
    return f"regexp_replace({x}, '<[^>\\n\\r\\x{{85}}\\x{{2028}}\\x{{2029}}]*>', '', 'g')"


def _sql_mentions(x: str) -> str:
    return f"regexp_replace({x}, '@[@_0-9a-z]*[^@_0-9a-z\\x{{10000}}-\\x{{10FFFF}}]?', '', 'g')"


def _sql_links(x: str) -> str:
    return f"regexp_replace({x}, '(?:http|pic\\.twitter|instagram|bit\\.ly|twitter)[^ ]*', '', 'g')"


def _sql_symbols(x: str) -> str:
    return f"regexp_replace({x}, '[^A-Za-z0-9 ]', ' ', 'g')"


def _sql_collapse(w: str) -> str:
    return (
        f"array_to_string(list_filter(string_split({w}, ''), "
        f"lambda ch, i: i = 1 OR ch <> string_split({w}, '')[i - 1]), '')"
    )


def _sql_shrink(w: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({w}, '[a-z]+') AND regexp_matches({w}, '{REPEAT_GATE_RE2}') "
        f"THEN {_sql_collapse(w)} ELSE {w} END"
    )


def _select(expr: str) -> str:
    return f"SELECT item_id, sentiment_text AS input, {expr} AS output FROM labelled_posts"


TEXT_APOSTROPHES_SQL = _select("replace(sentiment_text, '''', '')")
TEXT_TAGS_SQL = _select(_sql_tags("sentiment_text"))
TEXT_MENTIONS_SQL = _select(_sql_mentions("sentiment_text"))
TEXT_LINKS_SQL = _select(_sql_links("sentiment_text"))
TEXT_SYMBOLS_SQL = _select(_sql_symbols("sentiment_text"))
TEXT_SPACES_SQL = _select("regexp_replace(regexp_replace(sentiment_text, ' +', ' ', 'g'), ' $', '')")
TEXT_SHORT_TOKENS_SQL = _select(
    "array_to_string(list_filter(string_split(sentiment_text, ' '), lambda w: "
    "length(w) + length(regexp_replace(w, '[^\\x{10000}-\\x{10FFFF}]', '', 'g')) >= 3), ' ')"
)
TEXT_DIGIT_TOKENS_SQL = _select(
    "array_to_string(list_filter(string_split(sentiment_text, ' '), lambda w: regexp_full_match(w, '[a-z]+')), ' ')"
)
TEXT_REPEATS_SQL = _select(
    f"array_to_string(list_transform(string_split(sentiment_text, ' '), lambda w: {_sql_shrink('w')}), ' ')"
)


def normalize_sql(x: str) -> str:
    """DuckDB expression for the full cleaning of text expression ``x``."""
    cut = _sql_symbols(_sql_links(_sql_mentions(_sql_tags(f"replace({x}, '''', '')"))))
    words = (
        f"list_filter(list_transform(list_filter(string_split({cut}, ' '), lambda w: length(w) >= 3), "
        f"lambda w: lower(w)), lambda w: regexp_full_match(w, '[a-z]+'))"
    )
    return f"array_to_string(list_transform({words}, lambda w: {_sql_shrink('w')}), ' ')"


TEXT_NORMALIZE_SQL = _select(normalize_sql("sentiment_text"))
