"""Chart-spec jobs over the contest dataset: the flagship question and top-k charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartframe.functions.values import round_doubles
from chartframe.jobs.common import contest_scores
from chartframe.operators.order import top_rows
from chartframe.plans.spec import ChartSpec, run_spec

# The question "which three departments have the highest mean contest rating?" as a spec.
TOP_DEPARTMENTS_BY_MEAN_RATING = ChartSpec(
    chart="bar", x="department", y="contest_rating", agg="mean",
    sort_by="contest_rating", sort_order="desc", limit=3,
)

# Reference SQL (DuckDB): +inf sorts highest, an undefined mean (NaN) last, ties by department.
TOP_DEPARTMENTS_BY_MEAN_RATING_SQL = """
WITH g AS (
  SELECT department, avg(contest_rating) AS m
  FROM contest_scores
  WHERE department IS NOT NULL AND contest_rating IS NOT NULL AND NOT isnan(contest_rating)
  GROUP BY department
)
SELECT (row_number() OVER (ORDER BY CASE WHEN isnan(m) THEN NULL ELSE m END DESC NULLS LAST, department))::INTEGER
         AS position,
       department,
       round(CASE WHEN isfinite(m) THEN m END, 6) AS contest_rating
FROM g
ORDER BY position
LIMIT 3
"""

TOP_ENTRIES_BY_SOLVED_SQL = """
SELECT (row_number() OVER (ORDER BY problems_solved DESC, entry_id))::INTEGER AS position,
       entry_id, employee_id, problems_solved
FROM contest_scores
WHERE problems_solved IS NOT NULL
ORDER BY position
LIMIT 10
"""


def top_departments_by_mean_rating(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which three departments have the highest mean contest rating?"""
    out = run_spec(contest_scores(spark, base_dir), TOP_DEPARTMENTS_BY_MEAN_RATING, tie_keys=("department",))
    return round_doubles(out.select(F.col("position").cast("int"), "department", "contest_rating"))


def top_entries_by_solved(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The k entries with the most problems solved, ties by entry id."""
    df = contest_scores(spark, base_dir).filter(F.col("problems_solved").isNotNull())
    df = df.select("entry_id", "employee_id", "problems_solved")
    out = top_rows(df, k, [F.col("problems_solved").desc(), F.col("entry_id").asc()])
    return out.select(F.col("position").cast("int"), "entry_id", "employee_id", "problems_solved")
