"""What the questions and answers of the post dump say about each tag."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableml.functions.text import split_tags, tokenize
from tableml.operators.quantiles import grouped_median
from tableml.sources.tables import load, post_rows, post_text

QUESTION, ANSWER = "1", "2"


def distinct_posts(spark: SparkSession, base: str, **columns: F.Column) -> DataFrame:
    """``id`` and the given columns of every well-formed post; of posts that share
    an id, the one on the first line."""
    posts = post_rows(load(spark, base, "post_lines")).where(F.col("_corrupt_record").isNull())
    posts = posts.select(F.coalesce("_Id", F.lit("")).alias("id"), F.struct("line_no", *(c.alias(n) for n, c in columns.items())).alias("post"))
    return posts.groupBy("id").agg(F.min_by("post", "post.line_no").alias("post")).select("id", "post.*").drop("line_no")


def tag_names(tags: str) -> F.Column:
    """The distinct lower-case names in a tag string."""
    return F.array_distinct(F.filter(F.transform(split_tags(F.coalesce(F.col(tags), F.lit(""))), F.lower), lambda tag: tag != ""))


def question_response(spark: SparkSession, base: str) -> DataFrame:
    """Per tag: questions, those with an answer, answers, and the median hours to
    the first answer.

    An answer counts if its question is in the dump and it is not the earlier of
    the two.  Answers are reduced to one row for each question before they meet
    the tags.
    """
    posts = distinct_posts(spark, base, kind=F.col("_PostTypeId"), parent=F.col("_ParentId"),
                           at=F.col("_CreationDate").try_cast("timestamp"), tags=tag_names("_Tags"))
    questions = posts.where(F.col("kind") == QUESTION).select("id", F.col("at").alias("asked_at"), "tags")
    answers = posts.where(F.col("kind") == ANSWER).select(F.col("parent").alias("id"), "at")
    answered = (answers.join(questions.drop("tags"), "id").where(F.col("at") >= F.col("asked_at"))
                .groupBy("id").agg(F.count("*").alias("n_answers"),
                                   F.min((F.unix_micros("at") - F.unix_micros("asked_at")) / 3.6e9).alias("hours")))
    tagged = (questions.select("id", F.explode("tags").alias("tag")).join(answered, "id", "left")
              .select("tag", "n_answers", "hours"))
    counts = tagged.groupBy("tag").agg(F.count("*").alias("n_questions"), F.count("n_answers").alias("n_answered"),
                                       F.coalesce(F.sum("n_answers"), F.lit(0)).alias("n_answers"))
    return (counts.join(grouped_median(tagged, ["tag"], "hours"), "tag", "left")
            .withColumnRenamed("median", "median_hours"))


def tag_experts(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The ``k`` users of each tag whose answers have the highest total score.

    An answer counts under every tag of its question, if that is in the dump and
    the answer names its user; without a score it counts 0.  Equal totals are in
    order of the user ids' text.  A user's answers to one question are added up
    before they meet the tags.
    """
    posts = distinct_posts(spark, base, kind=F.col("_PostTypeId"), parent=F.col("_ParentId"), user=F.col("_OwnerUserId"),
                           score=F.coalesce(F.col("_Score").try_cast("long"), F.lit(0)), tags=tag_names("_Tags"))
    answers = (posts.where((F.col("kind") == ANSWER) & (F.col("user") != "")).groupBy(F.col("parent").alias("id"), "user")
               .agg(F.count("*").alias("n"), F.sum("score").alias("score")))
    questions = posts.where(F.col("kind") == QUESTION).select("id", "tags")
    users = (answers.join(questions, "id").select(F.explode("tags").alias("tag"), F.col("user").alias("userId"), "n", "score")
             .groupBy("tag", "userId").agg(F.sum("n").alias("n_answers"), F.sum("score").alias("total_score")))
    order = Window.partitionBy("tag").orderBy(F.desc("total_score"), "userId")
    return (users.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("tag", "rank", "userId", "n_answers", "total_score"))


def post_tag_keywords(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The ``k`` words of each tag whose share of the tag's posts exceeds their
    share of all others by most.

    Only words that stand in a tag's posts are scored; a word's number of other
    posts is its total less the tag's.
    """
    posts = (distinct_posts(spark, base, tags=tag_names("_Tags"), words=F.array_distinct(tokenize(post_text())))
             .where(F.size("tags") > 0))
    words = posts.select("tags", F.explode("words").alias("word")).where("word <> ''")
    total = words.groupBy("word").agg(F.count("*").alias("n_word"))
    sizes = posts.select(F.explode("tags").alias("tag")).groupBy("tag").agg(F.count("*").alias("n_tag"))
    used = words.select(F.explode("tags").alias("tag"), "word").groupBy("tag", "word").agg(F.count("*").alias("n_posts"))
    others = F.col("n_all") - F.col("n_tag")
    scored = (used.join(total, "word").join(sizes, "tag").crossJoin(posts.agg(F.count("*").alias("n_all")))  # one row
              .withColumn("share_in", F.col("n_posts") / F.col("n_tag"))
              .withColumn("share_out", F.when(others > 0, (F.col("n_word") - F.col("n_posts")) / others).otherwise(0.0))
              .withColumn("score", F.col("share_in") - F.col("share_out")))
    order = Window.partitionBy("tag").orderBy(F.desc("score"), "word")
    return (scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("tag", "rank", "word", "n_posts", "share_in", "share_out", "score"))
