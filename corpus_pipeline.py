"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory. All
but the last return the ``documents`` columns and ignore any others. Null text is treated as empty,
so the quality rules remove it; a null language uses the default threshold and the global cutoffs,
and a null source is treated as a separate source. Duplicate rows get the same filter results and
are collapsed during near-duplicate removal. Empty input produces empty output.

Texts are never truncated; packing splits a text that exceeds the sequence length into segments.
Tie-breaking: a toxicity score equal to its threshold is toxic, a quality metric equal to its cutoff
passes, a similarity equal to its threshold is a match, and each cluster keeps its smallest
``doc_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwatch.files import Folder
from cellwatch.llm.frames import prefilter_labelled_docs
from cellwatch.llm.jaccard import JaccardJoin
from cellwatch.llm.quality import calibrate_rules, add_quality_metrics
from cellwatch.llm.queries import (
    is_held_out,
    build_packed_segments,
    read_corpus_table,
    build_training_mix,
)
from cellwatch.llm.toxicity import fit_toxicity, flag_toxic
from cellwatch.runtime import new_shared_path, scratch, write_and_read

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that score below their language's toxicity threshold."""
    labels = read_corpus_table(spark, sf_dir, "labels").where(~is_held_out())
    model = fit_toxicity(docs, labels)
    thresholds = model.calibrate(
        model.score(prefilter_labelled_docs(docs, labels)), labels
    )
    return (
        flag_toxic(model.score(docs), thresholds).where("NOT is_toxic").select(*COLUMNS)
    )


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the base checks and their language's calibrated cutoffs."""
    labels = read_corpus_table(spark, sf_dir, "labels")
    cutoffs = calibrate_rules(
        add_quality_metrics(prefilter_labelled_docs(docs, labels)), labels
    )
    return cutoffs.judge(add_quality_metrics(docs)).where("kept").select(*COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each cluster, using Jaccard similarity >= 0.8 on word 5-grams."""
    return JaccardJoin(ngram=5, threshold=0.8).deduplicate(docs.select(*COLUMNS))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so that each source has its target share of words."""
    mixed = build_training_mix(docs).apply(docs.select(*COLUMNS))
    return mixed.withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document segment, with its token ids and training sequence position."""
    return build_packed_segments(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each stage's output and deleting the previous one."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_path = None
    for name, stage_fn in STAGES:
        with scratch():
            docs = write_and_read(
                stage_fn(spark, docs, sf_dir), path := new_shared_path(spark, name)
            )
        if previous_path is not None:
            Folder(spark, previous_path).delete()
        previous_path = path
    return docs
