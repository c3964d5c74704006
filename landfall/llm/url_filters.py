"""Allow or block pages by URL using rules, with a language model as the fallback."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.llm.texts import sanitize_text
from landfall.llm.url_model import UrlModel

ALLOW = "allow"
BLOCK = "block"
BLOCK_THRESHOLD = 0.5
# Words common in the hostnames of adult, advertising, gambling and spam sites.
SUSPECT_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "porn",
    "spam",
    "xxx",
)

HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame, rules: Mapping[str, str], url_column: str = "url"
) -> DataFrame:
    """Add ``host``, ``path``, and the longest matching ``rule`` and its ``verdict`` (null if none).

    ``rules`` is a manually maintained mapping from a host and path, like ``example.com/docs/``, to
    ``allow`` or ``block``. A rule matches URLs on that host or its subdomains by path prefix. Ties
    in rule length go to the rule with the longer host. The host is everything between ``://`` and
    the path, with A-Z lowercased. A null URL or one without ``://`` has an empty host and path.
    Existing columns with the same names are overwritten.
    """
    if not set(rules.values()) <= {ALLOW, BLOCK}:
        raise ValueError(f"a rule's verdict is {ALLOW} or {BLOCK}")
    host, path = (
        F.regexp_extract(sanitize_text(url_column), HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    parsed = pages.withColumns(
        {"host": F.translate(host, ascii_uppercase, ascii_lowercase), "path": path}
    )
    sorted_rules = sorted(
        rules, key=lambda rule: (len(rule), len(rule.split("/")[0])), reverse=True
    )

    def select_first_match(values: list[str]) -> Column:
        cases = [
            F.when(_matches_rule(rule), value)
            for rule, value in zip(sorted_rules, values)
        ]
        return F.coalesce(*cases, F.lit(None).cast("string"))

    verdicts = [rules[rule] for rule in sorted_rules]
    return parsed.withColumns(
        {
            "rule": select_first_match(sorted_rules),
            "verdict": select_first_match(verdicts),
        }
    )


def _matches_rule(rule: str) -> Column:
    domain, slash, path_prefix = rule.partition("/")
    in_domain = F.concat(F.lit("."), "host").endswith(f".{domain}")
    return in_domain & F.col("path").startswith(slash + path_prefix)


def filter_urls(
    pages: DataFrame,
    rules: Mapping[str, str],
    model: UrlModel,
    *,
    block_above: float = BLOCK_THRESHOLD,
    url_column: str = "url",
) -> DataFrame:
    """Run :func:`apply_url_rules`, add ``block_chance`` and assign a verdict to every row.

    If no rule matches, a URL is blocked when the model's calibrated probability exceeds
    ``block_above``. A null URL is scored as an empty string. Identical URLs get the same verdict.
    """
    with_rules = apply_url_rules(pages, rules, url_column)
    model_verdict = F.when(F.col("block_chance") > block_above, BLOCK).otherwise(ALLOW)
    scored = model.with_chance(with_rules, "block_chance", url_column)
    return scored.withColumn("verdict", F.coalesce("verdict", model_verdict))


def generate_weak_labels(
    pages: DataFrame,
    rules: Mapping[str, str],
    suspect_words: Sequence[str] = SUSPECT_WORDS,
    url_column: str = "url",
) -> DataFrame:
    """Return ``url, rejected`` rows for training a :class:`UrlModel` without manual labels.

    A matching rule takes precedence. Other URLs are rejected if their host has a suspect word.
    """
    host_words = F.split("host", "[^a-z]+")
    is_suspect = F.arrays_overlap(
        host_words, F.lit(list(suspect_words)).cast("array<string>")
    )
    return apply_url_rules(
        pages.select(sanitize_text(url_column).alias("url")), rules
    ).select("url", F.coalesce(F.col("verdict") == BLOCK, is_suspect).alias("rejected"))
