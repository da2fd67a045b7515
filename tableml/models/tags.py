"""Tags suggested for a question from its text.

The model is a table: a row for each tag with its share of the questions, and a
row for each of the words that tell most for a tag.  A tag's score for a text is
the logarithm of its share plus the weights of its words that stand in the text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableml.functions.text import tokenize
from tableml.models.store import table_location
from tableml.operators.sampling import hash_unit
from tableml.plans.questions import distinct_posts, tag_names
from tableml.sources.folders import write_version
from tableml.sources.tables import post_text

SEED = 42
WORDS = 50  # of each tag in the model


@dataclass
class TagRun:
    suggestions: DataFrame
    shares: DataFrame
    model: DataFrame


def _words(text: str | Column) -> Column:
    return F.filter(F.array_distinct(tokenize(text)), lambda word: word != "")


def learn_tags(questions: DataFrame, n_words: int = WORDS) -> DataFrame:
    """``tag, word, weight`` from questions with ``tags`` and ``words``; the row of a
    tag without a word holds the logarithm of its share.

    A word's weight is the logarithm of how much likelier a question with the tag
    has it than one without.  Each tag keeps the ``n_words`` likelier words whose
    shares differ most, so that the model grows with the number of tags alone.
    """
    sizes = questions.select(F.explode("tags").alias("tag")).groupBy("tag").agg(F.count("*").alias("n_tag"))
    n_all = questions.agg(F.count("*").alias("n_all"))  # one row
    total = questions.select(F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("n_word"))
    both = (questions.select(F.explode("tags").alias("tag"), "words").select("tag", F.explode("words").alias("word"))
            .groupBy("tag", "word").agg(F.count("*").alias("n_both")))
    share_in = (F.col("n_both") + 0.5) / (F.col("n_tag") + 1)
    share_out = (F.col("n_word") - F.col("n_both") + 0.5) / (F.col("n_all") - F.col("n_tag") + 1)
    order = Window.partitionBy("tag").orderBy(F.desc("gap"), "word")
    weights = (both.join(total, "word").join(sizes, "tag").crossJoin(n_all)
               .select("tag", "word", F.log(share_in / share_out).alias("weight"), (share_in - share_out).alias("gap"))
               .where("weight > 0").withColumn("place", F.row_number().over(order)).where(F.col("place") <= n_words))
    priors = sizes.crossJoin(n_all).select("tag", F.lit(None).cast("string").alias("word"), F.log(F.col("n_tag") / F.col("n_all")).alias("weight"))
    return priors.unionByName(weights.select("tag", "word", "weight"))


def suggest_tags(model: DataFrame, questions: DataFrame, k: int = 3) -> DataFrame:
    """``Id, rank, tag, score``: the ``k`` best tags for each question's ``words``,
    equal scores in order of the tags.

    No weight is negative.  So among the tags without a word in the text, only the
    ``k`` most frequent can be suggested, and no others are scored.
    """
    priors = model.where("word IS NULL").select("tag", F.col("weight").alias("prior"))
    frequent = priors.orderBy(F.desc("prior"), "tag").limit(k).select("tag", F.lit(0.0).alias("weight"))
    told = (questions.select("Id", F.explode("words").alias("word"))
            .join(model.where("word IS NOT NULL"), "word").select("Id", "tag", "weight"))
    scores = (told.unionByName(questions.select("Id").crossJoin(F.broadcast(frequent)))  # k rows
              .groupBy("Id", "tag").agg(F.sum("weight").alias("told")).join(priors, "tag")
              .select("Id", "tag", (F.col("told") + F.col("prior")).alias("score")))
    order = Window.partitionBy("Id").orderBy(F.desc("score"), "tag")
    return (scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("Id", "rank", "tag", "score"))


def tag_suggestions(spark: SparkSession, base: str, k: int = 3, fraction: float = 0.9, seed: int = SEED) -> TagRun:
    """Learn from ``fraction`` of the tagged questions and suggest tags for the rest.

    The model is kept as a table.  ``shares`` says for each rank how many
    suggestions were right.
    """
    questions = (distinct_posts(spark, base, tags=tag_names("_Tags"), words=_words(post_text()))
                 .where(F.size("tags") > 0).withColumnRenamed("id", "Id").persist())
    try:
        trains = hash_unit(seed, ["Id"]) < fraction
        path = write_version(learn_tags(questions.where(trains)), table_location(spark, "tag_model", base))
        model, tests = spark.read.parquet(path), questions.where(~trains)
        found = (suggest_tags(model, tests, k).join(tests.select("Id", "tags"), "Id")
                 .select("Id", "rank", "tag", "score", F.array_contains("tags", F.col("tag")).alias("correct")))
        found = spark.read.parquet(write_version(found, table_location(spark, "tag_suggestions", base)))
    finally:
        questions.unpersist()
    shares = found.groupBy("rank").agg(F.count("*").alias("n"), F.avg(F.col("correct").cast("double")).alias("share_correct"))
    return TagRun(found, shares, model)


def tag_suggestion_report(spark: SparkSession, base: str) -> DataFrame:
    """Suggested tags of every held-out question, and whether it carries them."""
    return tag_suggestions(spark, base).suggestions
