"""All URLs here are made up for the tests."""

import random

import numpy as np
import pytest

from landfall.llm.plans import URL_RULES
from landfall.llm.url_filters import apply_url_rules, filter_urls, generate_weak_labels
from landfall.llm.url_model import MAX_NGRAMS, InMemoryUrlModel, train_url_model
from tests.llm.support import with_clashing_columns, words
from tests.support.compare import collect_rows

EXAMPLE_SCHEMA = "url string, rejected boolean"


def make_pages_df(spark, urls):
    pages = spark.createDataFrame([(url,) for url in urls], "url string")
    return with_clashing_columns(pages, "host", "verdict", "label")


def example(seed: int) -> tuple[str, bool]:
    rng, (name, page) = random.Random(seed), words(2, seed)
    if seed % 4:
        return f"https://{name}.example/articles/{page}", False
    return (
        f"http://win{rng.randrange(999)}-{name}.example/go?id={rng.randrange(10**6)}",
        True,
    )


def count_ngrams(model) -> int:
    return (
        len(model.grams)
        if isinstance(model, InMemoryUrlModel)
        else model.shares.count()
    )


def conditional_probabilities(spark, model, context: bytes) -> np.ndarray:
    first_ngram = int.from_bytes(context) * 256
    if isinstance(model, InMemoryUrlModel):
        return model.next_byte_chances(first_ngram + np.arange(256))
    probs = model.next_byte_chances(
        spark.range(first_ngram, first_ngram + 256).toDF("gram")
    )
    return np.array(probs.drop("gram").collect())


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    cases = {
        "http://A.Example.NET/en/x?q#f": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "ftp://net/": ("net", "/", "net/", "block"),
        "http://a.example.com/de/\nb": (
            "a.example.com",
            "/de/\nb",
            "example.com/de/",
            "block",
        ),
        "://É.org/fr/": ("É.org", "/fr/", "org/fr/", "allow"),
        "http://example.net": ("example.net", "", None, None),
        "http://example.net:80/": ("example.net:80", "/", None, None),
        "http://planet/": ("planet", "/", None, None),
        "http://a.com?to=http://b.net/": ("a.com", "", None, None),
        **dict.fromkeys(["example.net/en/", "", None], ("", "", None, None)),
    }
    decisions = apply_url_rules(make_pages_df(spark, cases), URL_RULES)
    assert collect_rows(decisions, "host", "path", "rule", "verdict") == list(
        cases.values()
    )


def test_longer_host_breaks_tie_between_equal_length_rules(spark):
    decisions = apply_url_rules(
        make_pages_df(spark, ["x://a.b/cd"]), {"b/cd": "block", "a.b/": "allow"}
    )
    assert collect_rows(decisions, "verdict") == [("allow",)]


@pytest.mark.parametrize("max_grams", [MAX_NGRAMS, 150])
def test_model_classifies_urls_with_no_matching_rule(spark, max_grams):
    rows = [
        *map(example, range(1200)),
        example(0),
        (None, False),
        ("", True),
        ("x", None),
    ]
    model = train_url_model(
        spark.createDataFrame(rows, EXAMPLE_SCHEMA), max_grams=max_grams
    )
    assert isinstance(model, InMemoryUrlModel) == (count_ngrams(model) <= max_grams)
    for context in (b"examp", b"\xff\xffhtt", b"never"):
        probs = conditional_probabilities(spark, model, context)
        assert probs.min() > 0 and probs.sum(axis=0) == pytest.approx([1, 1])

    urls, rejected = zip(*map(example, range(5000, 5400)))
    edge_cases = [
        example(0)[0].replace(".example/", ".org/fr/"),
        None,
        "",
        "http://a/" + "é" * 10**6,
    ]
    decisions = filter_urls(
        make_pages_df(spark, [*urls, *edge_cases]), URL_RULES, model
    ).toPandas()
    assert ((decisions.verdict[:400] == "block") == rejected).mean() > 0.98
    assert decisions.verdict[400] == "allow" and decisions.block_chance[400] > 0.5
    assert decisions.block_chance[401] == decisions.block_chance[402]
    assert decisions.block_chance.between(0, 1).all()


def test_distributed_model_matches_in_memory_model(spark):
    rare_examples = [
        (f"https://zqxj.example/articles/{page}", True) for page in words(12, "rare")
    ]
    examples = spark.createDataFrame(
        [*map(example, range(1200)), *rare_examples], EXAMPLE_SCHEMA
    )
    urls = [
        "https://zqxj.example/articles/bade",
        *(example(n)[0] for n in range(5000, 5100)),
    ]
    pages = make_pages_df(spark, [*urls, urls[1], None, "", "http://a/" + "é" * 1000])
    in_memory, distributed = (
        filter_urls(model.with_difference(pages, "difference"), {}, model)
        .sort("url")
        .toPandas()
        for model in (
            train_url_model(examples),
            train_url_model(examples, max_grams=150),
        )
    )
    assert distributed.verdict[distributed.url == urls[0]].tolist() == ["block"]
    assert distributed.verdict.tolist() == in_memory.verdict.tolist()
    for column in ("difference", "block_chance"):
        assert distributed[column].tolist() == pytest.approx(
            in_memory[column].tolist(), abs=1e-9
        )


def test_probabilities_are_calibrated_with_noisy_labels(spark):
    rng = random.Random(1)
    rows = [
        (url, rejected != (rng.random() < 0.2))
        for url, rejected in map(example, range(12_000))
    ]
    model = train_url_model(spark.createDataFrame(rows[:8000], EXAMPLE_SCHEMA))
    decisions = filter_urls(
        spark.createDataFrame(rows[8000:], EXAMPLE_SCHEMA), {}, model
    ).toPandas()
    means = decisions.groupby("verdict")[["block_chance", "rejected"]].mean()
    assert means.rejected["allow"] < 0.3 < 0.65 < means.rejected["block"]
    assert means.block_chance.tolist() == pytest.approx(
        means.rejected.tolist(), abs=0.05
    )


def test_weak_labels_prioritize_rules_over_suspicious_keywords(spark):
    urls = [
        "x://my-casino.org/en/",
        "x://my-casino.org/fr/",
        "x://roads.org/casino",
        "x://a.net/",
    ]
    labels = generate_weak_labels(make_pages_df(spark, [*urls, None]), URL_RULES)
    assert collect_rows(labels, "rejected") == [
        (True,),
        (False,),
        (False,),
        (True,),
        (False,),
    ]


def test_model_allows_all_urls_without_training_data(spark):
    model = train_url_model(spark.createDataFrame([], EXAMPLE_SCHEMA))
    decisions = filter_urls(make_pages_df(spark, ["http://a.example/"]), {}, model)
    assert collect_rows(decisions, "verdict", "block_chance") == [("allow", "0.5")]
    assert filter_urls(make_pages_df(spark, []), URL_RULES, model).isEmpty()
