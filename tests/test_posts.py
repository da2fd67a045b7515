"""Post dump parsing and the text features, checked against a brute-force
Python parse of the same lines and against hand-made lines."""

from __future__ import annotations

import re
import xml.etree.ElementTree as ET
from collections import Counter

import pytest
from pyspark.ml.feature import Tokenizer
from pyspark.sql import functions as F
from tableml.sources.tables import load, parse_post_lines

JAVA_WS = "[ \t\n\x0b\f\r]"


def brute_parse(lines):
    """Python reading of the dump: (accepted posts, malformed line numbers)."""
    good, bad = [], []
    for line_no, line in lines:
        s = re.sub(r"^\s+|\s+$", "", line)
        if not s.startswith("<row "):
            continue
        try:
            a = ET.fromstring(s).attrib
        except ET.ParseError:
            bad.append(line_no)
            continue
        body = re.sub(r"<\S+>", " ", a.get("Body", ""))
        text = re.sub(" {2,}", " ", (a.get("Title", "") + " " + body).replace("\n", " "))
        good.append((a.get("Id", ""), a.get("Tags", ""), text))
    return good, bad


def java_split_lower(text):
    parts = re.split(JAVA_WS, text.lower())
    while parts and parts[-1] == "":
        parts.pop()
    return parts


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def dump(request, spark, data_root):
    base = f"{data_root}/{request.param}"
    lines = [(r.line_no, r.line) for r in load(spark, base, "post_lines").collect()]
    return base, lines


def test_read_posts_matches_python_parse(spark, dump):
    base, lines = dump
    want_good, want_bad = brute_parse(lines)
    checked = parse_post_lines(load(spark, base, "post_lines"))
    got_good = [tuple(r) for r in checked.accepted.collect()]
    got_bad = [r.line_no for r in checked.rejected.collect()]
    assert Counter(got_good) == Counter(want_good)
    assert sorted(got_bad) == sorted(want_bad)


def test_hand_made_lines(spark):
    # Made-up dump lines for the test, including a truncated one.
    lines = spark.createDataFrame([
        (0, '<?xml version="1.0"?>'),
        (1, "<posts>"),
        (2, '<row Id="1" Body="x"/>'),
        (3, '  <row Id="2" Title="T" Tags="&lt;javascript&gt;" '
            'Body="&lt;p&gt;Hi&lt;/p&gt; a &lt;a href=&quot;u&quot;&gt;b&#xA;c  d&#x9;e" />\t'),
        (4, '<row Id="3" Body="trunc'),
        (5, ""),
        (6, "</posts>"),
    ], "line_no bigint, line string")
    checked = parse_post_lines(lines)
    got = {r.Id: (r.Tags, r.Text) for r in checked.accepted.collect()}
    assert got["1"] == ("", " x")
    assert got["2"] == ("<javascript>", 'T a <a href="u">b c d\te')
    assert [r.line_no for r in checked.rejected.collect()] == [4]


def test_custom_markup_pattern_keeps_text(spark):
    from tableml.functions.text import strip_markup
    df = spark.createDataFrame([('<p>Hi</p> a <a href="u">b',)], "b string")
    greedy = df.select(strip_markup("b").alias("t")).first().t
    tight = df.select(strip_markup("b", "<[^>]+>").alias("t")).first().t
    assert "Hi" not in greedy and '<a href="u">' in greedy
    assert "Hi" in tight and "<a" not in tight
