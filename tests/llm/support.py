"""Synthetic text and small DataFrames for testing the corpus operators."""

import os
import random
import re
from pathlib import Path

from landfall.llm.tokens import DEFAULT_TOKENIZER
from tests.support.compare import physical_plan

SYLLABLES = "ba de fi go hu ja ke li mo nu pé ra so tü vi wa".split()
DOCUMENT_SCHEMA = "doc_id bigint, text string"


def words(count: int, seed) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def prose(word_count: int, seed) -> str:
    """Generate sentences of up to ten words, with four sentences per line."""
    all_words = words(word_count, seed)
    sentences = [
        " ".join(all_words[i : i + 10]).capitalize() + "."
        for i in range(0, word_count, 10)
    ]
    lines = [" ".join(sentences[i : i + 4]) for i in range(0, len(sentences), 4)]
    return "\n".join(lines)


def replace_words(text: str, stride: int, seed) -> str:
    """Return ``text`` with one in every ``stride`` words replaced by a random word."""
    tokens = text.split(" ")
    offset = random.Random(seed).randrange(min(stride, len(tokens)))
    tokens[offset::stride] = words(len(tokens[offset::stride]), f"edit {seed}")
    return " ".join(tokens)


def documents(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), DOCUMENT_SCHEMA)


def with_clashing_columns(df, *names: str):
    """Add columns whose values are their own names, to test name collisions and quoting."""
    literal_exprs = [
        f"'{name}' AS `{name}`" for name in (*names, "key", "count", "a.b c")
    ]
    return df.selectExpr("*", *literal_exprs)


def assert_no_python_udfs(df) -> None:
    assert not re.search("EvalPython|InPandas|InArrow|ArrowWindow", physical_plan(df))


def read_tokenizer_definition(name: str = DEFAULT_TOKENIZER) -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text("utf-8")
