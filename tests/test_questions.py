"""Tag questions against a plain reading of the dump by Python's XML parser."""

import re
import statistics
import xml.etree.ElementTree as ET
from collections import defaultdict
from datetime import datetime

import pytest

from tableml.operators.quantiles import grouped_median
from tableml.plans.questions import post_tag_keywords, question_response, tag_experts
from tableml.sources.tables import load


def first_posts(spark, base):
    posts = {}
    for row in sorted(load(spark, base, "post_lines").collect(), key=lambda r: r.line_no):
        line = row.line.strip(" \t\n\r\x0b\x0c")
        if line.startswith("<row "):
            try:
                post = ET.fromstring(line).attrib
            except ET.ParseError:
                continue
            posts.setdefault(post.get("Id", ""), post)
    return posts


def tags_of(post):
    return {tag.lower() for tag in re.findall("<([^<>]*)>", post.get("Tags", "")) if tag}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_question_response(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    posts = first_posts(spark, base)
    hours = defaultdict(list)
    for post in posts.values():
        question = posts.get(post.get("ParentId"))
        if post.get("PostTypeId") == "2" and question and question.get("PostTypeId") == "1" and post.get("CreationDate") and question.get("CreationDate"):
            late = datetime.fromisoformat(post["CreationDate"]) - datetime.fromisoformat(question["CreationDate"])
            if late.total_seconds() >= 0:
                hours[question["Id"]].append(late.total_seconds() / 3600)
    want = defaultdict(lambda: [0, 0, 0, []])
    for post in posts.values():
        if post.get("PostTypeId") == "1":
            for tag in tags_of(post):
                found, row = hours.get(post.get("Id", "")), want[tag]
                row[0] += 1
                if found:
                    row[1], row[2] = row[1] + 1, row[2] + len(found)
                    row[3].append(min(found))
    got = {r.tag: r for r in question_response(spark, base).collect()}
    assert got.keys() == want.keys() and len(got) > 5
    for tag, (questions, answered, answers, first) in want.items():
        assert tuple(got[tag])[1:4] == (questions, answered, answers)
        assert got[tag].median_hours == (pytest.approx(statistics.median(first)) if first else None)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tag_experts(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    posts, totals = first_posts(spark, base), defaultdict(lambda: [0, 0])
    for post in posts.values():
        question = posts.get(post.get("ParentId"), {})
        if post.get("PostTypeId") == "2" and question.get("PostTypeId") == "1" and post.get("OwnerUserId"):
            for tag in tags_of(question):
                total = totals[tag, post["OwnerUserId"]]
                total[0], total[1] = total[0] + 1, total[1] + int(post.get("Score", 0))
    want = []
    for tag in {tag for tag, _ in totals}:
        users = sorted((-score, user, n) for (t, user), (n, score) in totals.items() if t == tag)
        want += [(tag, rank, user, n, -score) for rank, (score, user, n) in enumerate(users[:3], 1)]
    got = [tuple(r) for r in tag_experts(spark, base, k=3).collect()]
    assert sorted(got) == sorted(want) and len(got) > 5


def test_grouped_median(spark):
    values = {"a": [5.0], "b": [1.0, 2.5], "c": [3.0, 3.0, 3.0, 9.0], "d": [None], None: [0.1, 0.2, 0.3, 7.0, -4.5], "e": [-1.5, 10.0, 0.0]}
    df = spark.createDataFrame([(k, v) for k, vs in values.items() for v in vs], "k string, v double").repartition(5)
    got = {r.k: r.median for r in grouped_median(df, ["k"], "v").collect()}
    assert got == {k: pytest.approx(statistics.median(vs)) for k, vs in values.items() if vs != [None]}
