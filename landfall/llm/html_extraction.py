"""Extract the main text of web pages with a conditional random field over their leaf blocks.

Each block is labelled as main text or boilerplate. Sequence labelling lets a block take on the label
of its neighbours, so a short heading or list item between paragraphs is kept, while an isolated
sentence in a footer is dropped.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.llm.crf import ChainCrf
from landfall.llm.html_blocks import leaf_blocks
from landfall.llm.html_features import (
    FEATURE_BYTES,
    find_marked_article_blocks,
    packed_features,
)
from landfall.llm.texts import map_texts, sanitize_text

MAX_TRAINING_PAGES = 2_000
MARKUP_LABELLED_PAGES = 400
BLOCK_SEPARATOR = "\n\n"


@dataclass(frozen=True)
class HtmlExtractor:
    crf: ChainCrf

    @classmethod
    def train(
        cls,
        labelled_pages: DataFrame,
        *,
        max_pages: int = MAX_TRAINING_PAGES,
        html_column: str = "html",
        text_column: str = "text",
    ) -> HtmlExtractor:
        """Train on at most ``max_pages`` pages labelled with their main text, one block per line.

        Only block features and labels are collected to the driver. A model trained on no pages
        labels every block as boilerplate.
        """
        pages = labelled_pages.select(
            sanitize_text(html_column).alias("html"), sanitize_text(text_column)
        )
        examples_udf = F.arrow_udf(
            _build_training_examples, "struct<features:binary,labels:binary>"
        )
        sample = _sample(pages.toDF("html", "text"), max_pages)
        rows = sorted(
            sample.select(examples_udf("html", "text").alias("e"))
            .select("e.*")
            .collect()
        )
        labels = np.frombuffer(b"".join(row.labels for row in rows), np.uint8)
        return cls(
            ChainCrf.fit(*_unpack_features([row.features for row in rows]), labels)
        )

    def main_text(self, html_column: str = "html") -> Column:
        """Return each page's main text blocks in document order, separated by blank lines.

        Pages are processed independently. The result is an empty string if the page is null, empty
        or has no main text; ties between labellings resolve to boilerplate. Malformed or truncated
        markup and pages of any length are supported.
        """
        return map_texts(sanitize_text(html_column), self._extract, "string")

    def _extract(self, pages: pa.Array) -> pa.Array:
        blocks = list(map(leaf_blocks, pages.to_pylist()))
        features, block_counts = _unpack_features(list(map(packed_features, blocks)))
        labels = np.split(
            self.crf.decode(features, block_counts), np.cumsum(block_counts)[:-1]
        )
        main_blocks = map(compress, blocks, labels)
        return pa.array(
            [
                BLOCK_SEPARATOR.join(b.text for b in page_blocks)
                for page_blocks in main_blocks
            ],
            pa.string(),
        )


def label_by_markup(
    pages: DataFrame, max_pages: int = MARKUP_LABELLED_PAGES, html_column: str = "html"
) -> DataFrame:
    """Sample pages and return ``html, text`` for those whose markup identifies the article text."""

    def extract_article_texts(batch: pa.Array) -> pa.Array:
        article_blocks = (
            find_marked_article_blocks(leaf_blocks(html)) for html in batch.to_pylist()
        )
        return pa.array(
            [
                BLOCK_SEPARATOR.join(b.text for b in page_blocks)
                for page_blocks in article_blocks
            ],
            pa.string(),
        )

    sample = _sample(pages.select(sanitize_text(html_column).alias("html")), max_pages)
    labelled_pages = sample.withColumn(
        "text", map_texts(F.col("html"), extract_article_texts, "string")
    )
    return labelled_pages.filter(F.col("text") != "")


def _sample(pages: DataFrame, max_pages: int) -> DataFrame:
    """Return the ``max_pages`` distinct pages with the lowest hashes, sorting only the hashes."""
    hashed = pages.withColumn("draw", F.xxhash64("html"))
    sampled_hashes = hashed.select("draw").distinct().orderBy("draw").limit(max_pages)
    return (
        hashed.join(F.broadcast(sampled_hashes), "draw")
        .dropDuplicates(["draw"])
        .drop("draw")
    )


def _build_training_examples(pages: pa.Array, main_texts: pa.Array) -> pa.Array:
    examples = []
    for html, text in zip(pages.to_pylist(), main_texts.to_pylist()):
        blocks, lines = leaf_blocks(html), {
            " ".join(line.split()) for line in text.split("\n")
        }
        examples.append(
            (packed_features(blocks), bytes(b.text in lines for b in blocks))
        )
    return pa.array(
        examples, pa.struct({"features": pa.binary(), "labels": pa.binary()})
    )


def _unpack_features(pages: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature matrix for all blocks and the block count per page."""
    packed = np.frombuffer(b"".join(pages), np.uint8).reshape(-1, FEATURE_BYTES)
    block_counts = np.array([len(page) // FEATURE_BYTES for page in pages], np.int64)
    return np.unpackbits(packed, axis=1, bitorder="little"), block_counts
