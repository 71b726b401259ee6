"""The training-data operations as named jobs over a folder of input tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm.embedding_dedup import embedding_links
from barlake.llm.exact_dedup import exact_duplicates
from barlake.llm.jaccard_join import jaccard_groups
from barlake.llm.language_model import backoff_scores
from barlake.llm.mixing import mix_sources
from barlake.llm.packing import pack_sequences
from barlake.llm.privacy import personal_data, span_listing
from barlake.llm.token_files import read_token_table, write_token_table
from barlake.llm.toxicity import toxicity_scorer
from barlake.llm.word_bpe import decode_ids, encode_texts
from barlake.sources.lake import work_root


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def _tokenizer() -> str:
    """The byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a third of the labels, chosen by the id's checksum, is held out."""
    docs = _read(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    score = toxicity_scorer(docs, _read(spark, folder, "labels").where(~held_out))
    return (
        docs.select("doc_id", held_out.alias("held_out"), "text")
        .withColumn("score", score(F.col("text")))
        .select("doc_id", "held_out", "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of at most 1,024 tokens, one row per piece."""
    # As many pieces as tokens: nothing but the length limits a sequence.
    return pack_sequences(_read(spark, folder, "documents"), _tokenizer(), segments=1024).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def token_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ids of all documents in as few bits as they need, read the files back, and list the documents."""
    root = work_root(spark, "token-table")
    write_token_table(_read(spark, folder, "documents"), root, _tokenizer())
    return read_token_table(spark, root).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which copy of its text stays."""
    return exact_duplicates(_read(spark, folder, "documents")).withColumnRenamed("text_digest", "text_sha256")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's slot in a mix of all sources, weighted by their volume to the power of 0.7."""
    return mix_sources(_read(spark, folder, "documents")).drop("row")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 90% of their three-word shingles, over any number of links."""
    return jaccard_groups(_read(spark, folder, "documents"))


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of embeddings of one label with a cosine of at least 0.93."""
    return embedding_links(_read(spark, folder, "embeddings"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is under a backoff model of the whole corpus."""
    return backoff_scores(_read(spark, folder, "documents"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document, by kind, with the words that reveal it."""
    return span_listing(personal_data(_read(spark, folder, "documents")))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded with a lower-case vocabulary and decoded again: token counts and digests."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoded = encode_texts(_read(spark, folder, "documents").select("doc_id", "text"), path)
    digests = encoded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), "ids")
    return decode_ids(digests, path).select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))
