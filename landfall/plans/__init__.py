"""Preconfigured pipelines that run the jobs and reports on the web-analytics dataset.

Every plan takes ``(spark, folder)``, where ``folder`` holds the tables listed in
:mod:`landfall.plans.dataset`. It processes all available input and returns a DataFrame.
Constants ending in ``_SQL`` are DuckDB reference queries that the tests compare results against.
"""
