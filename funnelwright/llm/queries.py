"""Queries that run each operator on a full corpus, with results small enough to compare or audit.

A source is a directory with `documents.parquet` (doc_id, text, lang), `labels.parquet` (doc_id,
quality) and `embeddings.parquet` (vec_id, embedding). Queries write any files to a new directory
under the session's checkpoint directory.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit, sha2, zeroifnull

from funnelwright.llm import bpe, sharding
from funnelwright.llm.jaccard import cluster_near_duplicates
from funnelwright.llm.language import identify_languages, train_language_model
from funnelwright.llm.packing import pack_documents
from funnelwright.llm.quality import score_quality, train_quality_model
from funnelwright.llm.repeated_spans import remove_repeated_spans
from funnelwright.llm.search import build_index, search
from funnelwright.llm.token_files import read_token_files, write_token_files
from funnelwright.llm.tokens import (
    BYTE_LEVEL_VOCABULARY,
    WORD_END_VOCABULARY,
    token_count,
    tokenize,
    tokenizer_path,
)
from funnelwright.llm.vector_dedup import cluster_near_duplicate_vectors
from funnelwright.sources.scratch import new_scratch_path

EOS_TOKEN_ID = 0
SHARDS = 8

# Documents whose id is a multiple of this value are used as search queries.
QUERY_STRIDE = 50


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read the named Parquet table from the corpus."""
    return spark.read.parquet(f"{source}/{name}.parquet")


def read_trusted_ids(spark: SparkSession, source: str) -> DataFrame:
    """Read the ids of the documents labelled as high quality."""
    return (
        read_table(spark, source, "labels").filter(col("quality") == 1).select("doc_id")
    )


def bpe_round_trip(spark: SparkSession, source: str) -> DataFrame:
    """Encode and decode each document, returning its token count and the digests of both forms."""
    encoded = bpe.encode_and_decode(
        _read_texts(spark, source), tokenizer_path(WORD_END_VOCABULARY)
    )
    return encoded.select(
        "doc_id",
        token_count("ids").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def span_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Remove duplicate passages from each document and report what was removed."""
    return remove_repeated_spans(_read_texts(spark, source))


def embedding_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Return each embedding's near-duplicate count and cluster. One vector per cluster is kept."""
    return cluster_near_duplicate_vectors(read_table(spark, source, "embeddings"))


def balanced_shards(spark: SparkSession, source: str) -> DataFrame:
    """Assign documents to eight shards balanced by bytes. `slot` is the position in the shard."""
    docs = _read_texts(spark, source)
    shard_map = sharding.balance_shards(
        docs, new_scratch_path(spark, "shard-map"), SHARDS
    )
    assigned = sharding.assign_shards(docs, shard_map).select(
        "doc_id",
        sharding.record_size().alias("size"),
        zeroifnull(crc32("text")).alias("text_crc32"),
        "shard",
        "virtual_slot",
    )
    return sharding.number_records(assigned).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def token_file_round_trip(spark: SparkSession, source: str) -> DataFrame:
    """Write and read back the corpus as token files, returning document offsets and checksums."""
    path = new_scratch_path(spark, "token-files")
    write_token_files(
        _read_texts(spark, source),
        path,
        tokenizer_path(BYTE_LEVEL_VOCABULARY),
        EOS_TOKEN_ID,
    )
    stored = read_token_files(spark, path)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's quality, holding out a third of the labels from training."""
    docs = _read_texts(spark, source)
    is_held_out = _is_in_fold(1, of=3)
    model = train_quality_model(
        docs, read_trusted_ids(spark, source).filter(~is_held_out)
    )
    predicted = (col("score") >= 0.5).cast("int")
    return score_quality(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def language_predictions(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    is_held_out = _is_in_fold(2, of=4)
    model = train_language_model(
        read_table(spark, source, "documents").filter(~is_held_out)
    )
    predictions = identify_languages(_read_texts(spark, source), model)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def packed_pieces(spark: SparkSession, source: str) -> DataFrame:
    """Pack 1,024-token sequences and return each chunk's source, checksum and position."""
    encoded = tokenize(
        _read_texts(spark, source), tokenizer_path(BYTE_LEVEL_VOCABULARY), EOS_TOKEN_ID
    )
    return (
        pack_documents(encoded)
        .withColumn("ids", crc32("ids"))
        .withColumnRenamed("ids", "ids_crc32")
    )


def jaccard_classes(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's five-word shingle count and cluster at a Jaccard threshold of 0.8."""
    return cluster_near_duplicates(_read_texts(spark, source))


def most_similar_documents(spark: SparkSession, source: str) -> DataFrame:
    """Return the corpus's top 10 BM25 matches for the full text of every fiftieth document."""
    docs = _read_texts(spark, source)
    path = new_scratch_path(spark, "search-index")
    build_index(docs, path)
    queries = docs.filter(col("doc_id") % QUERY_STRIDE == 0)
    return search(queries.withColumnRenamed("doc_id", "query_id"), path)


def _read_texts(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "documents").select("doc_id", "text")


def _is_in_fold(fold: int, of: int) -> Column:
    return crc32(col("doc_id").cast("string")) % of == fold
