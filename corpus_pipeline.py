"""Five-stage pipeline that turns raw documents into packed training sequences.

``sf_dir`` contains the ``documents``, ``labels`` and ``benchmark`` tables described in
:mod:`landfall.llm.plans`. Each stage consumes the full output of the previous stage. All stages
except the last return documents with the same columns as their input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.decontamination import drop_contaminated
from landfall.llm.packing import pack_pieces
from landfall.llm.plans import read_training_labels
from landfall.llm.quality_classifier import QualityClassifier
from landfall.llm.repeated_spans import remove_repeated_spans
from landfall.llm.simhash import drop_near_duplicates
from landfall.llm.tokens import tokenize_into_pieces
from landfall.plans.dataset import DataSet
from landfall.storage import keeps_only_result, materialize

# A passage of more than 50 short words can still fall below the operator's 400-byte threshold.
PASSAGE_WORDS = 51


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled documents.

    Each row is classified on its full text only. Null text is treated as an empty string.
    """
    dataset = DataSet(spark, sf_dir)
    return QualityClassifier.train(
        dataset.table("documents"), read_training_labels(dataset)
    ).keep_good(docs)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates, keeping the row with the lowest id in each SimHash cluster.

    That row is returned once even if it is duplicated. Null and empty texts form one cluster.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all occurrences of repeated spans of at least 400 bytes or 51 words.

    Recomputes ``n_chars``. Rows left with null, empty or whitespace-only text are dropped because
    they have nothing to train on.
    """
    deduplicated_df = remove_repeated_spans(docs, min_words=PASSAGE_WORDS).filter(
        F.col("text").rlike(r"\S")
    )
    if "n_chars" not in docs.columns:
        return deduplicated_df
    return deduplicated_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain a benchmark item. Rows with null or empty text are kept."""
    return drop_contaminated(docs, DataSet(spark, sf_dir).table("benchmark"))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids, their checksum and its packed position.

    :func:`landfall.llm.packing.assemble_sequences` turns the result into one row per sequence.
    """
    return pack_pieces(
        tokenize_into_pieces(docs).withColumn("ids_crc32", F.crc32("token_ids"))
    )


PIPELINE_STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on ``documents``, materializing each stage's output as Parquet.

    Outputs are written under ``spark.checkpoint.dir``. Only the final output is retained.
    """
    return _apply_stages(DataSet(spark, sf_dir).table("documents"), sf_dir)


@keeps_only_result
def _apply_stages(docs: DataFrame, sf_dir: str) -> DataFrame:
    *filter_stages, (_, final_stage) = PIPELINE_STAGES
    for _, stage in filter_stages:
        docs = materialize(stage(docs.sparkSession, docs, sf_dir))
    return final_stage(docs.sparkSession, docs, sf_dir)
