"""Jobs that load, clean, order and inventory the uploaded datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartframe.jobs.common import car_listings, contest_scores
from chartframe.operators.aggregate import distinct_values, value_counts
from chartframe.operators.dedupe import dedupe_by_key
from chartframe.operators.order import limit_rows, preview_rows, sort_key, with_position
from chartframe.operators.prepare import (
    drop_missing,
    project_columns,
    sample_rows,
    sanitize_non_finite,
    select_numeric,
)
from chartframe.session import output_dir
from chartframe.sources.tables import dataset_inventory, load_table

DATASETS = ("contest_scores", "car_listings")

# Reference SQL (DuckDB) for the dataset jobs.
LOAD_PARQUET_DATASET_SQL = "SELECT * FROM contest_scores"

LIST_DATASETS_SQL = """
SELECT 'contest_scores' AS dataset, count(*)::BIGINT AS n_rows, 18 AS n_columns,
       ['entry_id', 'employee_id', 'department', 'contest_rating', 'problems_solved', 'gender',
        'contest_at', 'loaded_at', 'is_remote', 'hire_date', 'email', 'profile_url', 'office_zip',
        'latitude', 'longitude', 'bonus', 'round_scores', 'comment'] AS columns
FROM contest_scores
UNION ALL
SELECT 'car_listings', count(*)::BIGINT, 9,
       ['listing_id', 'brand', 'model', 'price', 'engine_size', 'fuel', 'model_year', 'mileage_km', 'listed_on']
FROM car_listings
"""

PROJECT_COLUMNS_SQL = "SELECT department, gender, contest_rating FROM contest_scores"

DROP_MISSING_PAIRS_SQL = """
SELECT entry_id, department, contest_rating FROM contest_scores
WHERE department IS NOT NULL AND contest_rating IS NOT NULL AND NOT isnan(contest_rating)
"""

SANITIZE_NON_FINITE_SQL = """
SELECT entry_id, employee_id, department,
       CASE WHEN isfinite(contest_rating) THEN contest_rating END AS contest_rating,
       problems_solved, gender, contest_at, loaded_at, is_remote, hire_date, email, profile_url, office_zip,
       CASE WHEN isfinite(latitude) THEN latitude END AS latitude,
       CASE WHEN isfinite(longitude) THEN longitude END AS longitude,
       bonus,
       list_transform(round_scores, lambda v: CASE WHEN isfinite(v) THEN v END) AS round_scores,
       comment
FROM contest_scores
"""

SELECT_NUMERIC_COLUMNS_SQL = """
SELECT entry_id, employee_id, contest_rating, problems_solved, latitude, longitude, bonus FROM contest_scores
"""

DEDUPE_CONTEST_ENTRIES_SQL = """
SELECT * FROM contest_scores QUALIFY row_number() OVER (PARTITION BY entry_id) = 1
"""

DISTINCT_DEPARTMENTS_SQL = "SELECT DISTINCT department FROM contest_scores WHERE department IS NOT NULL"

GENDER_VALUE_COUNTS_SQL = """
WITH c AS (SELECT gender, count(*)::BIGINT AS n FROM contest_scores WHERE gender IS NOT NULL GROUP BY gender)
SELECT (row_number() OVER (ORDER BY n DESC, gender))::INTEGER AS position, gender, n FROM c
"""

SORT_LISTINGS_BY_PRICE_SQL = """
SELECT row_number() OVER (ORDER BY CASE WHEN isnan(price) THEN NULL ELSE price END DESC NULLS LAST,
                                   listing_id)::BIGINT AS position,
       listing_id, brand, price
FROM car_listings
"""

LIMIT_ROWS_SQL = """
SELECT row_number() OVER (ORDER BY listing_id)::BIGINT AS position, listing_id, brand, price
FROM car_listings ORDER BY listing_id LIMIT 100
"""

PREVIEW_BRANDS_SQL = """
SELECT (row_number() OVER (ORDER BY lower(brand), listing_id))::INTEGER AS position,
       listing_id, brand, price, (SELECT count(*) FROM car_listings)::BIGINT AS total_rows
FROM car_listings ORDER BY lower(brand), listing_id LIMIT 10
"""


def load_parquet_dataset(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored contest dataset, every row and column as stored."""
    return contest_scores(spark, base_dir)


def list_datasets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Name, row count and column list of each stored dataset."""
    return dataset_inventory({name: load_table(spark, base_dir, name) for name in DATASETS})


def project_contest_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Columns department and gender (plus an unknown name, skipped) with sort key contest_rating appended."""
    columns = ["department", "gender", "no_such_column"]
    return project_columns(contest_scores(spark, base_dir), columns, "contest_rating")


def drop_missing_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entries with both a department and a rating (infinite ratings stay)."""
    df = contest_scores(spark, base_dir).select("entry_id", "department", "contest_rating")
    return drop_missing(df, ["department", "contest_rating"])


def sanitize_contest_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """The contest dataset with every NaN and infinity, nested ones included, turned into null."""
    return sanitize_non_finite(contest_scores(spark, base_dir))


def select_numeric_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    return select_numeric(contest_scores(spark, base_dir))


def sample_contest_rows(spark: SparkSession, base_dir: str, n: int = 4500, seed: int = 42) -> DataFrame:
    """A repeatable sample of exactly min(n, rows) contest entries."""
    return sample_rows(contest_scores(spark, base_dir), n, seed)


def dedupe_contest_entries(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Write one row per entry_id to a clean copy of the dataset and return that copy.

    The copy replaces any earlier one at ``out_path`` (default: a folder below the
    session's shared work folder).
    """
    path = out_path or output_dir(spark, "contest_scores_deduped", base_dir)
    dedupe_by_key(contest_scores(spark, base_dir), ["entry_id"]).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def distinct_departments(spark: SparkSession, base_dir: str) -> DataFrame:
    return distinct_values(contest_scores(spark, base_dir), "department")


def gender_value_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frequency of each gender value, most frequent first."""
    out = value_counts(contest_scores(spark, base_dir), "gender")
    return out.select(F.col("position").cast("int"), "gender", "n")


def sort_listings_by_price(spark: SparkSession, base_dir: str) -> DataFrame:
    """All listings by price descending, missing prices last, ties by listing id."""
    df = car_listings(spark, base_dir).select("listing_id", "brand", "price")
    return with_position(df, [sort_key(df, "price", "desc"), F.col("listing_id").asc()])


def limit_listings(spark: SparkSession, base_dir: str, n=100) -> DataFrame:
    """The first n listings by listing id, as a spec's limit keeps them."""
    df = car_listings(spark, base_dir).select("listing_id", "brand", "price")
    return limit_rows(df, n, [F.col("listing_id").asc()])


def preview_brands(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first 10 listings by brand ignoring case, with the total row count."""
    df = car_listings(spark, base_dir).select("listing_id", "brand", "price")
    out = preview_rows(df, by="brand", n=10, tie_keys=["listing_id"])
    return out.select(F.col("position").cast("int"), "listing_id", "brand", "price", "total_rows")
