"""Corpus reports: each applies one operator to a whole stored table, as a function of (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagelake.llm import fingerprints, jaccard, language, mixing, nearest, pieces, pseudolikelihood, repeats, setsketch, toxicity, wrappers
from pagelake.sources.tables import read_table


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def piece_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its token count and digests of its token ids and of the text they decode to."""
    encoded = pieces.encode_documents(documents(spark, tables_dir).select("doc_id", "text"), piece_model())
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its predicted language; a quarter of the documents is kept out of the training sample."""
    docs = documents(spark, tables_dir)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    labelled = docs.where(F.col("doc_id").isNotNull() & ~held_out).select("text", "lang")
    found = language.identify(docs.select("doc_id", held_out.alias("held_out"), "text"), labelled)
    return found.select("doc_id", "held_out", "lang_pred", "score")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, whether it is toxic and how severe (0 clean to 2)."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    graded = toxicity.grade(docs, read_table(spark, tables_dir, "labels"))
    return graded.select("doc_id", "toxic", "severity")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every fiftieth embedding, the five others with the highest inner product."""
    vectors = nearest.whole_vectors(read_table(spark, tables_dir, "embeddings"), F.col("embedding"))
    return nearest.top_k(vectors, F.col("vec_id") % 50 == 0)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the size of its shingle set and the group of near duplicates it belongs to."""
    return jaccard.near_duplicates(documents(spark, tables_dir))


def sketched_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its group of near duplicates of similarity 0.85 or more, and whether it is the one to keep."""
    found = setsketch.near_duplicates(documents(spark, tables_dir))
    return found.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many bytes stand in an earlier document too, in how many runs, and a digest of the rest."""
    cut = repeats.cut_repeats(documents(spark, tables_dir).select("doc_id", "text"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    return cut.select("doc_id", size.alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its words and how many of them a mix of the sources by weight takes."""
    mix = mixing.mix(documents(spark, tables_dir).select("doc_id", "source", "text"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its fingerprint and an edited version's, and how near that version and the next document are to it."""
    return fingerprints.edited_neighbours(documents(spark, tables_dir))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every stored web page."""
    found = wrappers.extract(read_table(spark, tables_dir, "pages"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("bigint").alias("n_chars"))


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the log probability of all its tokens and their mean, from a network trained on the corpus."""
    scored = pseudolikelihood.scored(documents(spark, tables_dir), ["doc_id"])
    return scored.select("doc_id", "n_tokens", "log_prob", (F.col("log_prob") / F.nullif("n_tokens", F.lit(0))).alias("mean_log_prob"))
