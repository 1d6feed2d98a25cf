"""Text cleaning: hand-derived cases, laws, the DuckDB statements, and the plan shape."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from support import duck, rows_of, same_rows
from feedlens.functions import text as tx
from feedlens.plans import text as plans

# Input, expected full cleaning, what the case pins.
# Made-up social-media posts for the test (invented handles, links and words).
NORMALIZE_CASES = [
    ("I don't like Mondays", "dont like mondays", "apostrophe, short tokens, lower-case"),
    ("don’t stop", "don stop", "a curly apostrophe splits the word"),
    ("<b>great</b> movie", "great movie", "tags"),
    ("one<br>two", "onetwo", "a tag leaves no space"),
    ("yes <3 you > all", "yes all", "any <...> counts as a tag"),
    ("one <div\nclass> two", "one div class two", "a tag cannot span lines"),
    ("@bob_99 thanks mate", "thanks mate", "mentions"),
    ("@Johnny thanks", "ohnny thanks", "a capital ends the mention"),
    ("mail foo@bar.com now", "mail foocom now", "the terminator is dropped"),
    ("@a@b hello", "hello", "@ continues a mention"),
    ("abc@bob\U0001F600def", "abc def", "a non-BMP terminator still splits"),
    ("see http://t.co/x now", "see now", "links"),
    ("wowpic.twitter.com/x yes", "wow yes", "the token's prefix is kept"),
    ("love twitter and Twitter", "love and twitter", "markers are case-sensitive"),
    ("see http://t.co/x\nnext word", "see word", "only a space ends a link"),
    ("café naïve #happy", "caf happy", "ASCII only"),
    ("fish &amp; chips", "fish amp chips", "entities are not decoded"),
    ("gr8 day 2018 mp3s", "day", "digits drop whole tokens"),
    ("good goood hello hellooo", "good god hello helo", "a triple collapses every run"),
    ("coffee balloon committee", "cofe balon comite", "adjacent doubles"),
    ("SOOO aaa", "so a", "short tokens can reappear"),
    ("no it is ok", "", "everything is too short"),
    ("  many   spaces  ", "many spaces", "spaces"),
    ("", "", "empty"),
    (None, None, "null stays null"),
]

STEP_CASES = [
    (tx.remove_apostrophes, "it's don’t", "its don’t"),
    (tx.remove_tags, "one<br>two", "onetwo"),
    (tx.remove_tags, "yes <3 you > all", "yes  all"),
    (tx.remove_tags, "one <div\nclass> two", "one <div\nclass> two"),
    (tx.remove_tags, "a <x y> b", "a <x y> b"),
    (tx.remove_mentions, "@bob_99 thanks", "thanks"),
    (tx.remove_mentions, "@Johnny thanks", "ohnny thanks"),
    (tx.remove_mentions, "mail foo@bar.com now", "mail foocom now"),
    (tx.remove_mentions, "@a@b hello", "hello"),
    (tx.remove_mentions, "x@b\U0001F600y", "x\U0001F600y"),
    (tx.remove_links, "wowpic.twitter.com/x yes", "wow yes"),
    (tx.remove_links, "love twitter and Twitter", "love  and Twitter"),
    (tx.remove_links, "a http://x\nb c", "a  c"),
    (tx.replace_symbols, "café naïve #happy", "caf  na ve  happy"),
    (tx.replace_symbols, "a\U0001F600b", "a b"),
    (tx.collapse_spaces, "  many   spaces  ", " many spaces"),
    (tx.collapse_spaces, "a\t\tb ", "a\t\tb"),
    (tx.collapse_spaces, "", ""),
    (tx.keep_long_tokens, "no it is okay", "okay"),
    (tx.keep_long_tokens, "a\U0001F600 ab", "a\U0001F600"),
    (tx.keep_long_tokens, "  abc  ", "abc"),
    (tx.keep_letter_tokens, "gr8 day 2018 mp3s", "day"),
    (tx.keep_letter_tokens, "Good day", "day"),
    (tx.shrink_repeats, "goood hellooo coffee good hello Goood", "god helo cofe good hello Goood"),
    (tx.shrink_repeats, " aaa  b", " a  b"),
]


def _one(spark, fn, value):
    df = spark.createDataFrame([(value,)], T.StructType([T.StructField("t", T.StringType())]))
    return df.select(fn(F.col("t")).alias("o")).first()["o"]


@pytest.mark.parametrize("given,expected,why", NORMALIZE_CASES)
def test_normalize_cases(spark, given, expected, why):
    assert _one(spark, tx.normalize, given) == expected, why


@pytest.mark.parametrize("fn,given,expected", STEP_CASES)
def test_step_cases(spark, fn, given, expected):
    assert _one(spark, fn, given) == expected


def test_null_in_null_out(spark):
    for fn in (tx.remove_apostrophes, tx.remove_tags, tx.remove_mentions, tx.remove_links,
               tx.replace_symbols, tx.collapse_spaces, tx.keep_long_tokens, tx.keep_letter_tokens,
               tx.shrink_repeats, tx.normalize):
        assert _one(spark, fn, None) is None


def test_cleaning_is_not_idempotent(spark):
    once = _one(spark, tx.normalize, "SOOO aaa")
    assert once == "so a"
    assert _one(spark, tx.normalize, once) == ""


def test_tokens_are_the_words_of_the_cleaned_text(spark):
    # Made-up posts for the test.
    df = spark.createDataFrame([("Soooo GOOD, abc1def naïve words",), ("a 1 !",), ("",), (None,)], "s string")
    assert [r[0] for r in df.select(tx.normalize_tokens("s")).collect()] == [["so", "good", "words"], [], [], None]


def test_normalize_has_no_python_node(spark, small_dir):
    df = plans.text_normalize(spark, small_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


SQL_CASES = [
    ("text_apostrophes", plans.TEXT_APOSTROPHES_SQL),
    ("text_tags", plans.TEXT_TAGS_SQL),
    ("text_mentions", plans.TEXT_MENTIONS_SQL),
    ("text_links", plans.TEXT_LINKS_SQL),
    ("text_symbols", plans.TEXT_SYMBOLS_SQL),
    ("text_spaces", plans.TEXT_SPACES_SQL),
    ("text_short_tokens", plans.TEXT_SHORT_TOKENS_SQL),
    ("text_digit_tokens", plans.TEXT_DIGIT_TOKENS_SQL),
    ("text_repeats", plans.TEXT_REPEATS_SQL),
    ("text_normalize", plans.TEXT_NORMALIZE_SQL),
]


@pytest.mark.parametrize("name,sql", SQL_CASES)
def test_text_jobs_match_sql(spark, mid_dir, name, sql):
    got = rows_of(getattr(plans, name)(spark, mid_dir))
    want = duck(mid_dir, ["labelled_posts"]).sql(sql).fetchall()
    assert len(got) == len(want)
    assert same_rows(got, want)


def test_sql_handles_the_fixture_cases():
    import duckdb

    con = duckdb.connect()
    con.execute("CREATE TABLE labelled_posts(item_id VARCHAR, sentiment_text VARCHAR)")
    con.executemany("INSERT INTO labelled_posts VALUES (?, ?)", [(str(i), c[0]) for i, c in enumerate(NORMALIZE_CASES)])
    got = dict((r[0], r[2]) for r in con.sql(plans.TEXT_NORMALIZE_SQL).fetchall())
    for i, (_, expected, why) in enumerate(NORMALIZE_CASES):
        assert got[str(i)] == expected, why
