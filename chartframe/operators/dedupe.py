"""Removing repeated loads of the same record."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def dedupe_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key, for tables where rows sharing a key are identical copies.

    Spark plans this as a partial aggregation keyed on ``keys``: each task drops
    its local copies before the shuffle, so only distinct keys travel.
    """
    return df.dropDuplicates(list(keys))
