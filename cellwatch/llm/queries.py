"""Predefined corpus jobs. Each takes a SparkSession and the directory containing the input tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwatch.llm.extraction import extract_main_text
from cellwatch.llm.infill import FillInMiddle
from cellwatch.llm.jaccard import JaccardJoin
from cellwatch.llm.licenses import scan_licenses
from cellwatch.llm.minhash import MinHashDedup
from cellwatch.llm.mixing import MixPlan, mix_sources, round_robin_weights
from cellwatch.llm.packing import (
    SequenceLimits,
    build_instruction_examples,
    pack_examples,
)
from cellwatch.llm.quality import calibrate_rules, add_quality_metrics
from cellwatch.llm.search import Bm25, LexicalIndex
from cellwatch.llm.sharding import shuffle_into_shards
from cellwatch.llm.tokens import read_tokenizer
from cellwatch.llm.toxicity import fit_toxicity, flag_toxic
from cellwatch.llm.urls import ALLOW, BLOCK, UrlRule, filter_urls
from cellwatch.runtime import stage

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)
NUM_SHARDS = 16
TOKENIZER_FILE = "word_bpe_49k.json"
EOD_TOKEN_ID = 2
SEQUENCE_LIMITS = SequenceLimits(tokens=4096, segments=256, loss_tokens=4096)
INSTRUCTION_LIMITS = SequenceLimits(tokens=4096, segments=12, loss_tokens=3072)


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the 20% toxicity evaluation split. Null IDs are never held out."""
    return F.expr("(crc32(CAST(string(doc_id) AS BINARY)) % 5 = 0) IS TRUE")


def build_training_mix(docs_df: DataFrame) -> MixPlan:
    """Plan a mix of 150% of the corpus, with round-robin source weights 3, 1, 2 and up to 2 epochs."""
    return mix_sources(docs_df, round_robin_weights(3, 1, 2), budget=1.5, max_epochs=2)


def build_packed_segments(docs_df: DataFrame) -> DataFrame:
    """Pack ``docs_df`` into 4096-token sequences and return one row per segment with its ``ids``."""
    tokenizer = read_tokenizer(docs_df.sparkSession, TOKENIZER_FILE)
    return (
        pack_examples(docs_df, tokenizer, EOD_TOKEN_ID, SEQUENCE_LIMITS)
        .selectExpr("sequence_id", "ids", "inline(pieces)")
        .withColumn(
            "ids", F.expr("substring(ids, int(4 * offset + 1), int(4 * length))")
        )
        .withColumn("ids_crc32", F.crc32("ids"))
        .select(
            "doc_id",
            "start",
            "length",
            "ids_crc32",
            "doc_tokens",
            "sequence_id",
            "offset",
            "ids",
        )
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the training mix uses per document, and its source's target."""
    usage_df = build_training_mix(
        read_corpus_table(spark, data_dir, "documents")
    ).usage()
    return usage_df.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "first_slot"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the per-language cutoffs."""
    docs_df = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "lang", "text"
    )
    metrics_df = stage(add_quality_metrics(docs_df).drop("text"))
    quality_filter = calibrate_rules(
        metrics_df, read_corpus_table(spark, data_dir, "labels")
    )
    return quality_filter.judge(metrics_df).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "own_cutoffs"),
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document and their match positions."""
    docs_df = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return scan_licenses(docs_df).select("doc_id", "licenses", "license_matches")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by URL rule, falling back to host reputation."""
    pages_df = read_corpus_table(spark, data_dir, "pages").select(
        "page_id", "url", "html"
    )
    verdicts_df = filter_urls(pages_df, URL_RULES)
    return verdicts_df.select(
        "page_id", "host", "path", "rule", "verdict", "trust", "distrust"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages_df = read_corpus_table(spark, data_dir, "pages").select(
        "page_id", "url", "html"
    )
    return extract_main_text(pages_df).selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and classify it at both 0.5 and its language's threshold."""
    docs_df = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "lang", "text"
    )
    train_labels_df = read_corpus_table(spark, data_dir, "labels").where(~is_held_out())
    model = fit_toxicity(docs_df, train_labels_df)
    scored_df = stage(model.score(docs_df).drop("text"))
    return flag_toxic(scored_df, model.calibrate(scored_df, train_labels_df)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        F.expr("int(score >= 0.5) AS predicted"),
        "threshold",
        "is_toxic",
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot after a uniform shuffle into 16 row-balanced shards."""
    docs_df = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return shuffle_into_shards(docs_df, NUM_SHARDS).selectExpr(
        "doc_id",
        "nvl(octet_length(text), 0) + 1L AS size",
        "crc32(CAST(nvl(text, '') AS BINARY)) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def sequence_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document segment in the packed training sequences."""
    return build_packed_segments(read_corpus_table(spark, data_dir, "documents")).drop(
        "ids"
    )


def instruction_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each prompt-response example in the packed sequences."""
    examples_df = build_instruction_examples(
        read_corpus_table(spark, data_dir, "conversations")
    )
    tokenizer = read_tokenizer(spark, TOKENIZER_FILE)
    return (
        pack_examples(
            examples_df, tokenizer, EOD_TOKEN_ID, INSTRUCTION_LIMITS, prompt="prompt"
        )
        .selectExpr("sequence_id", "inline(pieces)")
        .selectExpr(
            *(
                "doc_id.*",
                "start",
                "length",
                "loss_tokens",
                "doc_tokens AS example_tokens",
            ),
            *("sequence_id", "offset"),
        )
    )


def similarity_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 0.85 Jaccard similarity over four-word shingles."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    return JaccardJoin(ngram=4, threshold=0.85).classes(docs_df, count_links=False)


def infill_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle split, with checksums to verify the round trip."""
    docs_df = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    infill = FillInMiddle(percent=90, spm_percent=20, seed=1)
    return infill.transform(docs_df).select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        F.length("prefix").cast("long").alias("prefix_chars"),
        F.length("middle").cast("long").alias("middle_chars"),
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(infill.restore(), 256).alias("restored_sha256"),
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pick the document to keep per MinHash cluster (0.85 similarity over five-word shingles)."""
    docs_df = read_corpus_table(spark, data_dir, "documents")
    return MinHashDedup(ngram=5, threshold=0.85).classes(docs_df)


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 BM25 matches for each benchmark item, to detect possible contamination."""
    docs_df, benchmark_df = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    index = LexicalIndex.build(docs_df, Bm25(k1_tenths=12, b_percent=25))
    return index.search(benchmark_df, k=20, id_column="item_id")
