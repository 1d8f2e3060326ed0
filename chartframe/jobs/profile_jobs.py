"""Profiles of the uploaded contest dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartframe.functions.values import round_doubles
from chartframe.jobs.common import car_listings, contest_scores
from chartframe.plans import profile as R
from chartframe.plans import suggest as S

NUMERIC_COLUMNS = ("entry_id", "employee_id", "contest_rating", "problems_solved", "latitude", "longitude", "bonus")
FLOAT_COLUMNS = ("contest_rating", "latitude", "longitude")
ALL_COLUMNS = (
    "entry_id", "employee_id", "department", "contest_rating", "problems_solved", "gender", "contest_at",
    "loaded_at", "is_remote", "hire_date", "email", "profile_url", "office_zip", "latitude", "longitude",
    "bonus", "round_scores", "comment",
)
TEXT_COLUMNS = ("department", "gender", "hire_date", "email", "profile_url", "office_zip", "comment")

# Reference SQL (DuckDB) for the profiles.
PROFILE_NUMERIC_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, round(stddev_samp(v), 6) AS std, min(v) AS min_value, max(v) AS max_value "
    f"FROM (SELECT CASE WHEN isfinite({c}::DOUBLE) THEN {c}::DOUBLE END AS v FROM contest_scores)"
    for c in NUMERIC_COLUMNS
)

PROFILE_TEMPORAL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, min({c}) AS earliest, max({c}) AS latest FROM contest_scores"
    for c in ("contest_at", "loaded_at")
)

PROFILE_CARDINALITY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT "
    + (f"CASE WHEN NOT isnan({c}) THEN {c} END" if c in FLOAT_COLUMNS else c)
    + ")::BIGINT AS num_unique_values FROM contest_scores"
    for c in ALL_COLUMNS
)

_KINDS_BY_TYPE = {
    "entry_id": "number", "employee_id": "number", "contest_rating": "number", "problems_solved": "number",
    "contest_at": "date", "loaded_at": "date", "is_remote": "boolean", "latitude": "number",
    "longitude": "number", "bonus": "number", "round_scores": "other",
}


def _date_test(c: str) -> str:
    t = f"trim({c})"
    return (
        f"(regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND try_strptime({t}, '%Y-%m-%d') IS NOT NULL)"
        f" OR (regexp_full_match({t}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')"
        f" AND try_strptime({t}, '%m/%d/%Y') IS NOT NULL)"
        f" OR (regexp_full_match({t}, '[0-9]{{1,2}} [A-Za-z]{{3}} [0-9]{{4}}')"
        f" AND try_strptime({t}, '%d %b %Y') IS NOT NULL)"
    )


def _kind_sql(i: int, c: str) -> str:
    if c in _KINDS_BY_TYPE:
        return f"SELECT '{c}' AS column_name, {i + 1} AS ordinal, '{_KINDS_BY_TYPE[c]}' AS kind"
    return (
        f"SELECT '{c}' AS column_name, {i + 1} AS ordinal, CASE WHEN count({c}) = 0 THEN 'category' "
        f"WHEN count(*) FILTER (WHERE {_date_test(c)}) >= 0.9 * count({c}) THEN 'date' "
        f"WHEN count(DISTINCT {c}) < 0.5 * count(*) THEN 'category' ELSE 'string' END AS kind FROM contest_scores"
    )


INFER_COLUMN_KINDS_SQL = "\nUNION ALL\n".join(_kind_sql(i, c) for i, c in enumerate(ALL_COLUMNS))


_IP_TEXT = r"[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}"
_NUMBER_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _tag_sql(c: str) -> str:
    """The semantic-tag rules for one contest column, in rule order."""
    if c in ("contest_at", "loaded_at", "is_remote", "round_scores"):
        return f"SELECT '{c}' AS column_name, NULL::VARCHAR AS tag"
    name = c.lower()
    if c in NUMERIC_COLUMNS:
        num = f"CASE WHEN isfinite({c}::DOUBLE) THEN {c}::DOUBLE END"
        tests = []
    else:
        t = f"trim({c})"
        cast = f"TRY_CAST({t} AS DOUBLE)"
        num = f"CASE WHEN regexp_matches({t}, '{_NUMBER_TEXT}') AND isfinite({cast}) THEN {cast} END"
        octets = f"list_bool_and(list_transform(string_split({t}, '.'), lambda p: TRY_CAST(p AS INTEGER) <= 255))"
        tests = [
            ("email", rf"regexp_full_match({t}, '[^@\s]*@[^@\s]*\.[^@\s]*')"),
            ("url", rf"regexp_matches({t}, '^https?://\S')"),
            ("ip address", rf"(regexp_full_match({t}, '{_IP_TEXT}') AND {octets})"),
        ]
        if "zip" in name or "postal" in name:
            tests.append(("zip code", f"regexp_full_match({t}, '[0-9]{{5}}(-[0-9]{{4}})?')"))
        tests.append(("gender", f"lower({t}) IN ('male', 'female', 'm', 'f', 'non-binary', 'other')"))
    if "lat" in name:
        tests.append(("latitude", f"({num}) BETWEEN -90 AND 90"))
    if "lon" in name or "lng" in name:
        tests.append(("longitude", f"({num}) BETWEEN -180 AND 180"))
    tests.append(("number", f"({num}) IS NOT NULL"))
    cases = " ".join(
        f"WHEN count({c}) > 0 "
        f"AND count(*) FILTER (WHERE {c} IS NOT NULL AND coalesce({test}, false)) >= 0.9 * count({c}) "
        f"THEN '{tag}'"
        for tag, test in tests
    )
    return f"SELECT '{c}' AS column_name, CASE {cases} END AS tag FROM contest_scores"


TAG_SEMANTIC_TYPES_SQL = "\nUNION ALL\n".join(_tag_sql(c) for c in ALL_COLUMNS)


def profile_numeric(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spread and range of every numeric contest column, finite values only."""
    return round_doubles(R.profile_numeric(contest_scores(spark, base_dir)))


def profile_temporal(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.profile_temporal(contest_scores(spark, base_dir))


def profile_cardinality(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.profile_cardinality(contest_scores(spark, base_dir))


def approx_column_cardinality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sketch-based distinct counts (about 0.8% relative standard error) of every contest column."""
    return R.profile_cardinality(contest_scores(spark, base_dir), exact=False, lg_k=14)


def profile_samples(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.profile_samples(contest_scores(spark, base_dir), 3, 42)


def infer_column_kinds(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.infer_column_kinds(contest_scores(spark, base_dir))


def tag_semantic_types(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.tag_semantic_types(contest_scores(spark, base_dir))


def summarize_dataset(spark: SparkSession, base_dir: str) -> DataFrame:
    """The full column profile of the contest dataset."""
    return round_doubles(R.profile_dataset(contest_scores(spark, base_dir), 3, 42))


def suggest_charts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Column pairs of each dataset, ranked by how much one explains the other."""
    contests = S.suggest_charts(contest_scores(spark, base_dir)).select(F.lit("contest_scores").alias("dataset"), "*")
    cars = S.suggest_charts(car_listings(spark, base_dir)).select(F.lit("car_listings").alias("dataset"), "*")
    return contests.unionAll(cars)
