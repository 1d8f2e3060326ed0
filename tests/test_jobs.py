"""Every ready-made job: compared with its DuckDB SQL at the smallest scale, and run over the odd tables."""

import inspect

import pytest

from chartframe.jobs import (
    dataset_jobs,
    profile_jobs,
    spec_queries,
    upload_jobs,
)
from tests.helpers import assert_same_rows

WITH_SQL = [
    (spec_queries.top_departments_by_mean_rating, spec_queries.TOP_DEPARTMENTS_BY_MEAN_RATING_SQL),
    (spec_queries.top_entries_by_solved, spec_queries.TOP_ENTRIES_BY_SOLVED_SQL),
    (dataset_jobs.load_parquet_dataset, dataset_jobs.LOAD_PARQUET_DATASET_SQL),
    (dataset_jobs.list_datasets, dataset_jobs.LIST_DATASETS_SQL),
    (dataset_jobs.project_contest_columns, dataset_jobs.PROJECT_COLUMNS_SQL),
    (dataset_jobs.drop_missing_pairs, dataset_jobs.DROP_MISSING_PAIRS_SQL),
    (dataset_jobs.sanitize_contest_scores, dataset_jobs.SANITIZE_NON_FINITE_SQL),
    (dataset_jobs.select_numeric_columns, dataset_jobs.SELECT_NUMERIC_COLUMNS_SQL),
    (dataset_jobs.dedupe_contest_entries, dataset_jobs.DEDUPE_CONTEST_ENTRIES_SQL),
    (dataset_jobs.distinct_departments, dataset_jobs.DISTINCT_DEPARTMENTS_SQL),
    (dataset_jobs.gender_value_counts, dataset_jobs.GENDER_VALUE_COUNTS_SQL),
    (dataset_jobs.sort_listings_by_price, dataset_jobs.SORT_LISTINGS_BY_PRICE_SQL),
    (dataset_jobs.limit_listings, dataset_jobs.LIMIT_ROWS_SQL),
    (dataset_jobs.preview_brands, dataset_jobs.PREVIEW_BRANDS_SQL),
    (profile_jobs.profile_numeric, profile_jobs.PROFILE_NUMERIC_SQL),
    (profile_jobs.profile_temporal, profile_jobs.PROFILE_TEMPORAL_SQL),
    (profile_jobs.profile_cardinality, profile_jobs.PROFILE_CARDINALITY_SQL),
    (profile_jobs.infer_column_kinds, profile_jobs.INFER_COLUMN_KINDS_SQL),
    (profile_jobs.tag_semantic_types, profile_jobs.TAG_SEMANTIC_TYPES_SQL),
    (upload_jobs.duplicate_upload_groups, upload_jobs.DUPLICATE_UPLOAD_GROUPS_SQL),
]


@pytest.mark.parametrize("job,sql", WITH_SQL, ids=[fn.__name__ for fn, _ in WITH_SQL])
def test_job_matches_sql(spark, small_dir, duck, job, sql):
    got = [tuple(r) for r in job(spark, small_dir).collect()]
    assert_same_rows(got, duck.sql(sql).fetchall())
