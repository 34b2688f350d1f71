"""Predefined reports that run each corpus operator over a whole table.

Each takes a Spark session and the directory containing the `documents`, `pages`, `benchmark` and
`labels` tables, and returns one row per input row. Large outputs are hashed so that results are
cheap to store and compare; the underlying operators return the full texts, spans and token ids.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm import bpe, quality_classifier, quality_rules
from blotter.llm.decontamination import flag_contamination
from blotter.llm.frames import (
    read_corpus,
    read_table,
    checkpoint_and_free_shuffles,
    text_or_empty,
    split_non_empty,
)
from blotter.llm.html_extraction import extract_text
from blotter.llm.jaccard import JaccardJoin
from blotter.llm.license_rules import FAMILY_NAMES
from blotter.llm.licenses import scan_licenses
from blotter.llm.secrets import scan_secrets
from blotter.llm.sharding import assign_shards
from blotter.llm.substrings import remove_repeated_passages
from blotter.llm.text_statistics import COUNT_COLUMNS, with_statistics

N_SHARDS = 24
PLAIN_SECRET_KINDS = ("assign", "access", "hex")


def interleaved_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balanced by row count and stratified by source."""
    doc_metadata = read_corpus(spark, data_dir).select(
        "doc_id",
        "source",
        (F.octet_length(text_or_empty()).cast("long") + 8).alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
    )
    return assign_shards(doc_metadata, N_SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "source",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.85 on four-word shingles."""
    return JaccardJoin(
        read_corpus(spark, data_dir), shingle_words=4, threshold=0.85
    ).classes()


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count, with hashes of its token ids and decoded text."""
    vocabulary = bpe.Vocabulary.load()
    encoded = bpe.encode(read_corpus(spark, data_dir), vocabulary)
    serialized_ids = F.concat_ws(" ", F.col("token_ids").cast("array<string>"))
    return bpe.decode(encoded, vocabulary).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(serialized_ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing benchmark items, with matches as `item:start:end` word offsets."""
    flagged = flag_contamination(
        read_corpus(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return flagged.select(
        "doc_id",
        "contaminated",
        F.size("matches").cast("long").alias("n_items"),
        F.coalesce(F.array_max("matches.similarity"), F.lit(0.0)).alias("similarity"),
        _format_spans(F.col("matches"), "item_id").alias("matches"),
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents; report word counts and an output hash."""
    kept_words = F.concat_ws(" ", split_non_empty(F.col("kept_text")))
    return remove_repeated_passages(read_corpus(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2(kept_words, 256).alias("kept_sha256")
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    return extract_text(read_corpus(spark, data_dir, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def learned_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and the results of the base and learned quality rules."""
    texts = read_corpus(spark, data_dir).select("doc_id", "text")
    statistics = checkpoint_and_free_shuffles(with_statistics(texts).drop("text"))
    rules = quality_rules.learn_rules(statistics, read_table(spark, data_dir, "labels"))
    evaluated = quality_rules.apply_rules(statistics, rules)
    return evaluated.select("doc_id", *COUNT_COLUMNS, "base_failed", "kept", "rule")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's licenses. The base columns cover all plain family name matches."""
    base = F.filter(
        "detections", lambda detection: detection.signature < len(FAMILY_NAMES)
    )
    return scan_licenses(read_corpus(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(base.start).cast("long").alias("first_word"),
        F.array_max(base.start).cast("long").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct(base.label)), ",").alias(
            "base_labels"
        ),
        F.array_join(F.sort_array(F.array_union(base.label, "licenses")), ",").alias(
            "labels"
        ),
        F.col("confidence").alias("score"),
        F.array_join("licenses", ",").alias("resolved_labels"),
    )


def cotrained_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's junk and toxicity probabilities, and whether it passes the filter."""
    docs = read_corpus(spark, data_dir)
    model = quality_classifier.train(docs, read_table(spark, data_dir, "labels"))
    return model.score(docs).select(
        "doc_id", "score", "kept", "junk_probability", "toxic_probability"
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's credentials as `kind:start:end`, and count `PLAIN_SECRET_KINDS`."""

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding.kind.isin(*kinds))

    return scan_secrets(read_corpus(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in PLAIN_SECRET_KINDS
        ),
        F.sha2(_format_spans(filter_findings(*PLAIN_SECRET_KINDS), "kind"), 256).alias(
            "base_sha256"
        ),
        _format_spans(F.col("findings"), "kind").alias("spans"),
    )


def _format_spans(spans: Column, label_field: str) -> Column:
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", span[label_field], span.start, span.end)
    )
    return F.array_join(formatted, ",")
