"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data folder) and works on all that the stage
before it kept.  All but the last return the columns of ``documents``, whatever
columns those are besides doc_id, text, source and n_chars.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.llm import mixing, near_duplicates, packing, quality, repeated_lines
from dimforge.llm.common import put_back, set_aside, store, table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    net = quality.fit(docs, table(spark, sf_dir, "labels"))
    scored = quality.score_documents(set_aside(docs), net)
    return scored.filter(F.col("quality_score") >= quality.KEEP_FROM).select(*put_back(docs.columns))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that an earlier document holds, and documents of which
    nothing is left; n_chars follows the text."""
    shorter = repeated_lines.drop_repeated_windows(set_aside(docs))
    length = F.when(F.col("n_lines_removed") > 0, F.char_length("text")).otherwise(F.col("others.n_chars"))
    columns = dict(zip(docs.columns, put_back(docs.columns)))
    columns["n_chars"] = length.cast(docs.schema["n_chars"].dataType).alias("n_chars")
    return shorter.filter((F.col("n_lines_removed") == 0) | F.col("text").rlike(r"\S")).select(*columns.values())


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of every near-duplicate group."""
    groups = near_duplicates.near_duplicate_groups(docs)
    others = store(groups.filter("component_id != doc_id").select("doc_id").distinct(), "dropped-documents")
    return docs.join(others, "doc_id", "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents until each source has its share of words."""
    mixed = mixing.mix(docs).select(F.col("doc_id").alias("of"), "copies").dropDuplicates(["of"])
    copies = store(mixed.filter("copies > 0"), "copies")
    return (
        set_aside(docs)
        .join(copies.hint("merge"), F.col("doc_id").eqNullSafe(F.col("of")))
        .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies").cast("long"))))
        .select(*put_back(docs.columns))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document's tokens in sequences of 1024."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", keep_one_of_each_group),
    ("source mixing", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is stored before the next."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
