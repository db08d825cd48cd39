"""The corpus pipeline: documents in, encoded training documents out.

Each stage takes (spark, docs, tables_dir) and returns what it keeps. ``run``
writes every stage's result as Parquet under the session's shared checkpoint
folder and reads it back as the next stage's input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagelake.llm import jaccard, mixing, pieces, repeats, reports, toxicity
from pagelake.sources.lake import fresh_location
from pagelake.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Toxic documents go."""
    return toxicity.keep_clean(docs, read_table(spark, tables_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates stays."""
    return jaccard.keep_one_of_each(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Passages that an earlier document has too are cut from the text."""
    return repeats.keep_first_passages(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents are repeated or left out until every source has its share of words."""
    return mixing.repeat_documents(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Texts become token ids."""
    model = pieces.read_model(reports.piece_model())
    return docs.select("doc_id", "source", "lang", pieces.encode(docs["text"], model).alias("token_ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_sources),
    ("token_ids", encode_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the stored ``documents`` table."""
    docs, folder = read_table(spark, tables_dir, "documents"), fresh_location(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
