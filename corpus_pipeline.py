"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output, and all but the last preserve the document schema.
`sf_dir` is the directory containing `documents.parquet` and `labels.parquet`.

    spark-submit corpus_pipeline.py <input directory> <new output directory>
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from funnelwright.llm.jaccard import drop_near_duplicates
from funnelwright.llm.language import filter_by_language, train_language_model
from funnelwright.llm.packing import assemble_sequences, pack_documents
from funnelwright.llm.quality import filter_by_quality, train_quality_model
from funnelwright.llm.queries import EOS_TOKEN_ID, read_table, read_trusted_ids
from funnelwright.llm.repeated_spans import remove_repeated_spans
from funnelwright.llm.stages import stored
from funnelwright.llm.tokens import BYTE_LEVEL_VOCABULARY, tokenize, tokenizer_path
from funnelwright.session import build_session


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents confidently classified as a language in `lang`; no-op if there are none."""
    model = train_language_model(docs)
    return filter_by_language(docs, model) if model.languages else docs


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that resemble those labelled high quality; no-op without such labels."""
    return filter_by_quality(
        docs, train_quality_model(docs, read_trusted_ids(spark, sf_dir))
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the lowest document id in each group."""
    return drop_near_duplicates(docs)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeat occurrences of passages and drop any documents left empty."""
    deduplicated = remove_repeated_spans(docs, report=False).filter(col("text") != "")
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into one row per chunk, with token ids, checksum and position."""
    vocabulary_path = tokenizer_path(BYTE_LEVEL_VOCABULARY)
    chunks = pack_documents(
        tokenize(docs.select("doc_id", "text"), vocabulary_path, EOS_TOKEN_ID)
    )
    return chunks.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("language_id", filter_language),
    ("quality_classifier", filter_quality),
    ("jaccard_join", deduplicate_documents),
    ("substring_dedup", deduplicate_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order, writing each result to Parquet and reading it back for the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline, and write its sequences padded to their full length."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "source", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    args = parser.parse_args()
    chunks = run(build_session(), args.source)
    assemble_sequences(chunks, pad_id=EOS_TOKEN_ID).write.parquet(args.output)


if __name__ == "__main__":
    main()
