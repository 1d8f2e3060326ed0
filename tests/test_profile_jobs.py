import math
from collections import Counter

from chartframe.jobs import dataset_jobs, profile_jobs


def test_summary_agrees_with_separate_profiles(spark, small_dir):
    summary = {r.column_name: r for r in profile_jobs.summarize_dataset(spark, small_dir).collect()}
    kinds = {r.column_name: r.kind for r in profile_jobs.infer_column_kinds(spark, small_dir).collect()}
    uniques = {r.column_name: r.num_unique_values for r in profile_jobs.profile_cardinality(spark, small_dir).collect()}
    numeric = {r.column_name: r for r in profile_jobs.profile_numeric(spark, small_dir).collect()}
    samples = {r.column_name: r.samples for r in profile_jobs.profile_samples(spark, small_dir).collect()}
    assert sorted(summary) == sorted(kinds)
    for name, row in summary.items():
        assert row.kind == kinds[name], name
        assert row.num_unique_values == uniques[name], name
        assert len(row.samples) == min(3, uniques[name]) == len(samples[name]), name
        assert sorted(row.samples) == sorted(samples[name]), name
        if name in numeric:
            n = numeric[name]
            assert (row.std is None) == (n.std is None)
            if n.std is not None:
                assert math.isclose(row.std, n.std, rel_tol=1e-6), name
            assert math.isclose(float(row.min_value), n.min_value) and math.isclose(float(row.max_value), n.max_value)


def test_sample_job_is_exact_repeatable_sub_multiset(spark, small_dir):
    whole = dataset_jobs.load_parquet_dataset(spark, small_dir)

    def key(r):
        return repr(tuple(r))

    a = dataset_jobs.sample_contest_rows(spark, small_dir).collect()
    b = dataset_jobs.sample_contest_rows(spark, small_dir).collect()
    total = whole.count()
    assert len(a) == min(4500, total)
    assert Counter(map(key, a)) == Counter(map(key, b))
    pool = Counter(map(key, whole.collect()))
    assert not (Counter(map(key, a)) - pool)
