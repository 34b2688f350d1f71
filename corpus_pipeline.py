"""Convert raw documents to token IDs: classify, deduplicate, decontaminate, redact and encode.

Each stage takes the Spark session, the previous stage's output and the input table directory. All
but the last preserve the input columns. See each stage's operator for how it handles nulls, empty
text, duplicate rows and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm import bpe, decontamination, jaccard, quality_classifier, secrets
from blotter.llm.frames import (
    read_corpus,
    configure_for_long_texts,
    read_table,
    isolate_columns,
    text_or_empty,
)
from blotter.runtime import new_scratch_path


def keep_good_documents(
    spark: SparkSession, docs_df: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop low-quality or toxic documents using a classifier co-trained on the `labels` table."""
    configure_for_long_texts(spark)
    return quality_classifier.train(docs_df, read_table(spark, sf_dir, "labels")).keep(
        docs_df
    )


def drop_near_duplicates(
    spark: SparkSession, docs_df: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate group (five-word shingles, Jaccard >= 0.8)."""
    configure_for_long_texts(spark)
    return jaccard.drop_near_duplicates(docs_df)


def drop_contaminated(
    spark: SparkSession, docs_df: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table."""
    configure_for_long_texts(spark)
    return decontamination.decontaminate(
        docs_df, read_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs_df: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and adjust `n_chars` by the change in length."""
    configure_for_long_texts(spark)
    df, restore = isolate_columns(docs_df, "doc_id", "text", "n_chars")
    redacted_df = secrets.redact_secrets(
        df.withColumn("length_before", F.length("text"))
    )
    n_chars = F.expr("n_chars + coalesce(length(text) - length_before, 0)")
    return restore(redacted_df.withColumn("n_chars", n_chars))


def encode_tokens(spark: SparkSession, docs_df: DataFrame, sf_dir: str) -> DataFrame:
    """Add `token_ids`, the token count, and a flag for whether decoding reproduces the text."""
    configure_for_long_texts(spark)
    df, restore = isolate_columns(docs_df, "text")
    vocabulary = bpe.Vocabulary.load()
    decoded_df = bpe.decode(bpe.encode(df, vocabulary), vocabulary)
    validation_columns = {
        "n_tokens": F.size("token_ids").cast("long"),
        "round_trips": F.col("decoded") == text_or_empty().cast("binary"),
    }
    return restore(
        decoded_df.withColumns(validation_columns), "token_ids", *validation_columns
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secret_redaction", redact_secrets),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, writing each output to shared scratch storage."""
    scratch_dir = new_scratch_path(spark, "corpus")
    docs_df = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs_df, sf_dir).write.parquet(f"{scratch_dir}/{name}.parquet")
        docs_df = read_corpus(spark, scratch_dir, name)
    return docs_df
