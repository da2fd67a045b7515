"""Licence notices in documents, found with DataFrame functions alone.

Licence phrases are counted wherever their words stand together.  Beyond
them, an index of licence notices finds notices that were reworded, shortened or
name a licence in another way: all words of a notice that a document holds are
looked up, and where enough stand as far apart as in the notice, the document
carries it, provided that the notice's key phrase is in place too.  Two words are
enough if they are among the notice's rarest in the corpus; of others it takes
three, not all from the key phrase.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableml.llm.frames import own_names, read_table, without

# Phrases that name a licence by themselves, and their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Label, key phrase and wording of common licence notices.
NOTICES = [
    ("mit", "mit", "released under the mit license"),
    ("mit", "hereby granted", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("apache", "apache", "licensed under the apache license version 2 0"),
    ("gpl", "gnu", "licensed under the gnu general public license version 3"),
    ("gpl", "gpl", "licensed under the gpl version 3"),
    ("bsd", "redistribution and use", "redistribution and use in source and binary forms with or without modification"),
    ("bsd", "bsd license", "released under the bsd license"),
    ("mpl", "mozilla public license", "subject to the terms of the mozilla public license v 2 0"),
    ("cc-by", "cc by 4 0", "licensed under cc by 4 0"),
    ("cc-by-nc", "cc by nc", "licensed under cc by nc 4 0"),
    ("cc-by-sa", "cc by sa", "licensed under cc by sa 4 0"),
    ("unlicense", "public domain", "this is free and unencumbered software released into the public domain"),
]
RARE_WORDS = 3  # of each notice that count as its rarest
ALIGNED_RARE = 2  # of them that are enough in place
ALIGNED = 3  # words of any kind that are enough in place

_BETWEEN = "[\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+"
ADDED = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]


def spaced(text: Column) -> Column:
    """The words of a text with one space before, between and after them."""
    return F.regexp_replace(F.concat(F.lit(" "), F.coalesce(text, F.lit("")), F.lit(" ")), _BETWEEN, " ")


def _spaces(text: Column) -> Column:
    return (F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" "), F.lit("")))).cast("long")


def _any_of(phrases: list[str]) -> str:
    """Pattern for the place before any of the phrases; A-Z in either case."""
    return f"(?i)(?<= )(?=(?:{'|'.join(phrases)}) )"


def _notices(spark: SparkSession) -> DataFrame:
    """``notice, label, place, word, in_key``: every word of every notice, and
    whether it belongs to the key phrase."""
    rows = []
    for i, (label, key, text) in enumerate(NOTICES):
        start = f" {text} ".index(f" {key} ")
        first = text[:start].count(" ")
        rows.append(F.struct(F.lit(i).alias("notice"), F.lit(label).alias("label"), F.lit(text).alias("text"),
                             F.lit(first).alias("first"), F.lit(first + key.count(" ")).alias("last")))
    return (spark.range(1).select(F.inline(F.array(*rows)))
            .select("notice", "label", "first", "last", F.posexplode(F.split("text", " ")).alias("place", "word"))
            .select("notice", "label", "place", "word", F.col("place").between(F.col("first"), F.col("last")).alias("in_key")))


def notice_index(words: DataFrame) -> DataFrame:
    """The words of all notices with their places, as bits too, and their shares of
    the notice by inverse document frequency.  ``rare`` and ``beyond`` are the
    bits of the rarest words, those outside the key phrase and those in it, else 0.
    ``words`` has ``spaced``."""
    notices = _notices(words.sparkSession)
    known = sorted({w for _, _, text in NOTICES for w in text.split()})
    held = F.array_intersect(F.split(F.lower("spaced"), " "), F.array(*map(F.lit, known)))
    counts = (words.select(F.explode(F.concat(held, F.array(F.lit("")))).alias("word"))  # "" counts the documents
              .groupBy("word").agg(F.count("*").alias("n")))
    total = counts.where("word = ''").select(F.col("n").alias("n_all"))
    order = Window.partitionBy("notice").orderBy("n", "word", "place")
    return (notices.join(F.broadcast(counts), "word").withColumn("rarity", F.row_number().over(order))
            .join(F.broadcast(total))
            .withColumn("idf", F.log((F.col("n_all") + 1) / (F.col("n") + 0.5)))
            .withColumn("share", F.col("idf") / F.sum("idf").over(Window.partitionBy("notice")))
            .withColumn("bit", F.expr("shiftleft(1L, place)"))
            .select("notice", "label", "place", "word", "share", "bit",
                    F.when(F.col("rarity") <= RARE_WORDS, F.col("bit")).otherwise(0).alias("rare"),
                    F.when(F.col("in_key"), 0).otherwise(F.col("bit")).alias("beyond"),
                    F.when(F.col("in_key"), F.col("bit")).otherwise(0).alias("key"),
                    F.count_if("in_key").over(Window.partitionBy("notice")).alias("n_key")))


@own_names
def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` plus, for each text: ``n_words``; ``n_base``, the places of licence
    phrases; ``first_word`` and ``last_word``, the first and last of them (words
    from 0, else null); ``base_labels`` of these phrases; ``labels``, also those
    of notices found by their words; and ``score``, 1 with a phrase, else the
    share of the best notice's words, weighted by rarity, that stand in place.

    Null and empty texts have no words.  Rows that share an id share the labels
    of their notices; rows without an id have those of phrases only.  Columns
    named like those added are replaced.
    """
    docs = without(docs, ADDED)
    words = docs.select(F.col(id_col).alias("_id"), spaced(F.col(text_col)).alias("spaced"))
    keys = "|".join(sorted({key for _, key, _ in NOTICES}))
    index = F.broadcast(notice_index(words))
    named = F.array_compact(F.array(*(F.when(F.contains("spaced", F.lit(f" {key} ")), F.lit(i)) for i, (_, key, _) in enumerate(NOTICES))))
    in_place = {c: F.bit_count(F.bit_or(c)) for c in ("bit", "rare", "beyond", "key")}
    notices = (words.where(F.col("_id").isNotNull() & F.col("spaced").rlike(f"(?i) (?:{keys}) "))
               .select("_id", F.lower("spaced").alias("spaced"))
               .select("_id", "spaced", named.alias("named"))  # once a text, not once a word
               .select("_id", "named", F.posexplode(F.split(F.substring("spaced", 2, 2**31 - 1), " ")).alias("at", "word"))
               .join(index, "word")
               .where(F.array_contains("named", F.col("notice")))
               .groupBy("_id", "notice", "label", (F.col("at") - F.col("place")).alias("offset"))
               .agg(*(n.alias(c) for c, n in in_place.items()), F.sum("share").alias("share"), F.max("n_key").alias("n_key"))
               .where("key = n_key")
               .where((F.col("rare") >= ALIGNED_RARE) | ((F.col("bit") >= ALIGNED) & (F.col("beyond") > 0)))
               .groupBy("_id").agg(F.collect_set("label").alias("_labels"), F.max("share").alias("_share")))

    parts = F.split("_spaced", _any_of(list(PHRASES)))
    found = F.array_compact(F.array(*(F.when(F.col("_spaced").rlike(f"(?i) {phrase} "), F.lit(label))
                                      for phrase, label in PHRASES.items())))
    counted = (docs.withColumn("_spaced", spaced(F.col(text_col))).withColumn("_parts", parts)
               .withColumn("n_words", _spaces(F.col("_spaced")) - 1)
               .withColumn("n_base", (F.size("_parts") - 1).cast("long"))
               .withColumn("first_word", F.when(F.col("n_base") > 0, _spaces(F.col("_parts")[0]) - 1))
               .withColumn("last_word", F.when(F.col("n_base") > 0, F.col("n_words") - _spaces(F.element_at("_parts", -1))))
               .withColumn("_base", F.when(F.col("n_base") > 0, found).otherwise(F.array().cast("array<string>")))
               .drop("_spaced", "_parts"))
    joined = counted.join(notices, counted[id_col] == notices["_id"], "left")
    every = F.array_union("_base", F.coalesce("_labels", F.array().cast("array<string>")))
    return joined.select(
        *docs.columns, "n_words", "n_base", "first_word", "last_word",
        F.concat_ws(",", F.array_sort(F.array_distinct("_base"))).alias("base_labels"),
        F.concat_ws(",", F.array_sort(every)).alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.least(F.coalesce("_share", F.lit(0.0)), F.lit(1.0))).alias("score"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named in every document."""
    return find_licenses(read_table(spark, folder, "documents").select("doc_id", "text")).drop("text")
