"""Predefined pipelines that run the operators with production settings on a folder of Parquet tables.

* ``documents (doc_id, text, lang, source, n_chars)``, the corpus;
* ``labels (doc_id, quality, toxic)``, binary labels for a subset of the documents;
* ``benchmark (item_id, text)``, test items that must be excluded from training;
* ``pages (page_id, url, html)``, raw web pages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.decontamination import score_contamination
from landfall.llm.html_extraction import HtmlExtractor, label_by_markup
from landfall.llm.html_starter import generate_starter_pages
from landfall.llm.packing import pack_pieces
from landfall.llm.quality_classifier import MIN_QUALITY, QualityClassifier
from landfall.llm.quality_rules import apply_quality_rules, count_words
from landfall.llm.repeated_spans import remove_byte_spans, find_repeated_spans
from landfall.llm.simhash import near_duplicate_groups
from landfall.llm.texts import text_bytes
from landfall.llm.tokens import tokenize_into_pieces
from landfall.llm.toxicity import TOXICITY_THRESHOLD, ToxicityClassifier
from landfall.llm.training import is_held_out
from landfall.llm.url_filters import ALLOW, BLOCK, filter_urls, generate_weak_labels
from landfall.llm.url_model import train_url_model
from landfall.plans.dataset import DataSet
from landfall.storage import SharedPath

# Smaller tables are repartitioned across all cores, since their scans produce too few tasks.
SMALL_BYTES_PER_CORE = 4 * 2**20
PASSAGE_WORDS = 51
URL_RULES = {
    "net/": BLOCK,
    "example.net/en/": ALLOW,
    "example.com/de/": BLOCK,
    "org/fr/": ALLOW,
}

WORD_COUNTS_SQL = r"""
WITH split AS (
    SELECT row_number() OVER () AS number, doc_id, coalesce(text, '') AS whole,
        regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')]
            AS lines
    FROM documents
), placed AS (
    SELECT number, unnest(range(len(words))) AS start, unnest(words) AS word FROM split
), windows AS (
    SELECT number, start, string_agg(word, ' ') OVER ahead AS eight FROM placed
    WINDOW ahead AS (PARTITION BY number ORDER BY start ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
    QUALIFY count(*) OVER ahead = 8
), repeated AS (
    SELECT number, start FROM windows QUALIFY count(*) OVER (PARTITION BY number, eight) > 1
), covered AS (
    SELECT number, count(DISTINCT start + step) AS n FROM repeated, range(8) AS steps(step)
    GROUP BY number
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM split LEFT JOIN covered USING (number)
"""

URL_RULE_MATCHES_SQL = """
SELECT page_id,
    translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
    regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
    CASE
        WHEN ('.' || host) LIKE '%.example.net' AND path LIKE '/en/%' THEN 'example.net/en/'
        WHEN ('.' || host) LIKE '%.example.com' AND path LIKE '/de/%' THEN 'example.com/de/'
        WHEN ('.' || host) LIKE '%.org' AND path LIKE '/fr/%' THEN 'org/fr/'
        WHEN ('.' || host) LIKE '%.net' AND path LIKE '/%' THEN 'net/'
    END AS rule
FROM pages
"""


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    dataset = DataSet(spark, folder)
    num_cores = spark.sparkContext.defaultParallelism
    is_small = (
        SharedPath(spark, dataset.path("documents")).size()
        < SMALL_BYTES_PER_CORE * num_cores
    )
    return (
        dataset.table("documents").repartition(num_cores)
        if is_small
        else dataset.table("documents")
    )


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its near-duplicate group."""
    groups_df = near_duplicate_groups(read_documents(spark, folder))
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def suffix_array_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Report per-document results of removing all repeated substrings of at least 400 bytes.

    A repeated passage of more than 50 words can be shorter than 400 bytes. ``n_repeated`` (the
    repeated byte count) and ``clean_text`` (the remaining text) also account for those passages.
    """
    docs_df = read_documents(spark, folder)
    spans_df = find_repeated_spans(
        docs_df, min_words=PASSAGE_WORDS, byte_spans_column="byte_spans"
    )
    doc_bytes = text_bytes("text")
    byte_spans = F.col("byte_spans")
    all_spans = F.col("repeated_spans")

    def sum_span_lengths(spans: Column) -> Column:
        return F.aggregate(
            spans,
            F.lit(0).cast("bigint"),
            lambda acc, span: acc + span["end"] - span["start"],
        )

    return spans_df.select(
        "doc_id",
        F.length(doc_bytes).cast("bigint").alias("n_bytes"),
        sum_span_lengths(byte_spans).alias("n_removed"),
        F.size(byte_spans).cast("bigint").alias("n_spans"),
        F.sha2(remove_byte_spans(doc_bytes, byte_spans), 256).alias("kept_sha256"),
        sum_span_lengths(all_spans).alias("n_repeated"),
        remove_byte_spans(doc_bytes, all_spans, whole_characters=True)
        .cast("string")
        .alias("clean_text"),
    )


def sequence_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and checksum."""
    pieces_df = tokenize_into_pieces(read_documents(spark, folder))
    return pack_pieces(
        pieces_df.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
    )


def benchmark_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report the best match."""
    dataset = DataSet(spark, folder)
    scored_df = score_contamination(
        dataset.table("documents"), dataset.table("benchmark")
    )
    return scored_df.select(
        "doc_id", "contaminated", "score", "item_id", "first_word", "end_word"
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the 20% holdout labels."""
    dataset = DataSet(spark, folder)
    model = ToxicityClassifier.train(
        dataset.table("documents"), read_training_labels(dataset)
    )
    return _build_predictions(
        read_documents(spark, folder), model.score(), TOXICITY_THRESHOLD
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality with a model trained without the 20% holdout labels."""
    dataset = DataSet(spark, folder)
    model = QualityClassifier.train(
        dataset.table("documents"), read_training_labels(dataset)
    )
    return _build_predictions(read_documents(spark, folder), model.score(), MIN_QUALITY)


def read_training_labels(dataset: DataSet) -> DataFrame:
    return dataset.table("labels").filter(~is_held_out())


def _build_predictions(
    docs_df: DataFrame, score: Column, threshold: float
) -> DataFrame:
    scored_df = docs_df.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def adaptive_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's counts and whether it meets the thresholds for its language and source."""
    docs_df = read_documents(spark, folder).select("doc_id", "lang", "source", "text")
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    evaluated_df = apply_quality_rules(count_words(docs_df).drop("text"))
    return evaluated_df.select(
        "doc_id", *count_columns, "base_failed", "kept", "failed_rules"
    )


def url_filter_decisions(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to a model trained on all URLs."""
    pages_df = DataSet(spark, folder).table("pages")
    decisions_df = filter_urls(
        pages_df, URL_RULES, train_url_model(generate_weak_labels(pages_df, URL_RULES))
    )
    return decisions_df.select(
        "page_id", "host", "path", "rule", "verdict", "block_chance"
    )


def main_text_extraction(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's main text, training on the starter pages and a sample labelled by markup."""
    pages_df = DataSet(spark, folder).table("pages")
    extractor = HtmlExtractor.train(
        generate_starter_pages(spark).union(label_by_markup(pages_df))
    )
    extracted_df = pages_df.select(
        "page_id", "url", extractor.main_text().alias("text")
    )
    return extracted_df.withColumn("n_chars", F.length("text").cast("bigint"))
