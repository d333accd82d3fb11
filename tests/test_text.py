"""Text rules against plain Python: title case, e-mail validation, trimming, truncation."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starforge.functions.text import normalize_email, title_case, trim_spaces, truncate_to_width

# Letters, digits, punctuation and white space, including accented, Cyrillic, Greek and CJK text.
ALPHABET = list("abcXYZ019 '/-&.,@\t ") + list("éÉñÑüÜøØçÅдЖβΩ日本")


def python_title(s):
    return s.strip().title() if s else None


def python_email(s):
    if not s:
        return None
    t = s.strip().lower()
    return t if re.match(r"[^@]+@[^@]+\.[^@]+", t) else None


def run(spark, fn, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(fn("s")).collect()]


def test_title_case_examples(spark):
    values = ["AC/DC", "o'brien", "don't stop", "3rd st", "USA", None, "", "   ", "\tÉcole  ÑANDÚ "]
    assert run(spark, title_case, values) == [
        "Ac/Dc", "O'Brien", "Don'T Stop", "3Rd St", "Usa", None, None, "", "École  Ñandú"]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=12), min_size=1, max_size=25))
def test_title_case_matches_python(spark, values):
    assert run(spark, title_case, values) == [python_title(v) for v in values]


def test_normalize_email_examples(spark):
    values = [" A@B.Com ", "a@b", "a@b.c@d", "@b.c", None, "", "  "]
    assert run(spark, normalize_email, values) == ["a@b.com", None, "a@b.c@d", None, None, None, None]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(alphabet=list("ab.@ \tX"), max_size=10), min_size=1, max_size=25))
def test_normalize_email_matches_python(spark, values):
    assert run(spark, normalize_email, values) == [python_email(v) for v in values]


def test_trim_removes_spaces_only(spark):
    assert run(spark, trim_spaces, [" \tx ", "   ", None, "a b", "x "]) == ["\tx", "", None, "a b", "x "]


def test_truncate_counts_code_points(spark):
    df = spark.createDataFrame([("日本語テキスト",), ("ab",), (None,)], "s string")
    assert [r[0] for r in df.select(truncate_to_width("s", 3)).collect()] == ["日本語", "ab", None]
    assert [r[0] for r in df.select(F.length(truncate_to_width("s", 3))).collect()] == [3, 2, None]
