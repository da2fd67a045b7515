"""From raw documents to training token ids, one stage after another.

Each stage reads what the one before it wrote, works on all of it, and returns
the documents it keeps; the last one returns them as token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableml.llm.byte_pairs import encode_texts, rank_file, read_ranks
from tableml.llm.decontamination import find_benchmark_passages
from tableml.llm.frames import read_table
from tableml.llm.line_dedup import drop_repeated_lines
from tableml.llm.near_duplicates import near_duplicate_groups
from tableml.llm.quality import fit_quality, score_quality
from tableml.session import work_dir


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are more likely bad than good go; learnt from all labels."""
    model = fit_quality(docs, read_table(spark, sf_dir, "labels"))
    return score_quality(docs, model).where("score >= 0.5").select(docs.columns)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lines that three or more documents share stay in one of them."""
    cut = drop_repeated_lines(docs).withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents that are nearly the same, the one with the smallest id stays."""
    found = near_duplicate_groups(docs)
    return found.where("doc_id is null or doc_id = component_id").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that quote a benchmark item go."""
    found = find_benchmark_passages(docs, read_table(spark, sf_dir, "benchmark"))
    return found.where("n_hit = 0").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids in place of the texts."""
    return encode_texts(docs, read_ranks(rank_file())).drop("text")


STAGES = [
    ("quality classifier", drop_low_quality),
    ("line dedup", cut_repeated_lines),
    ("near duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("byte-pair encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder; every result is written
    as Parquet below the shared work folder and read again."""
    docs, folder = read_table(spark, sf_dir, "documents"), work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = os.path.join(folder, str(number))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
