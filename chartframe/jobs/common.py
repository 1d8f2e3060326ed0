"""Shared pieces of the ready-made jobs over the service tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chartframe.sources.tables import load_table


def contest_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """The uploaded staff contest dataset."""
    return load_table(spark, base_dir, "contest_scores")


def car_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The uploaded car listings dataset."""
    return load_table(spark, base_dir, "car_listings")
