import os

from chartframe.jobs import profile_jobs


def test_approx_cardinality_within_five_percent(spark, small_dir):
    exact = {r.column_name: r.num_unique_values for r in profile_jobs.profile_cardinality(spark, small_dir).collect()}
    approx = {r.column_name: r.num_unique_estimate for r in profile_jobs.approx_column_cardinality(spark, small_dir).collect()}
    assert set(exact) == set(approx)
    for name, n in exact.items():
        assert abs(approx[name] - n) <= 0.05 * n, name
