"""School records: catalog and JSON loads, joins, groupings and sorted listings.

``student_infos`` holds (name, age) and ``student_scores`` (name, score);
a name may repeat in both.  ``student_json`` holds JSON text: score records
(``id``, ``name``, ``age``, ``score``) and class records (``name``,
``class``).  Names match exactly: case and trailing spaces matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.operators.grouping import cogroup, sorted_value_lists
from logweave.operators.ranking import with_position
from logweave.session import scratch_path
from logweave.sources import catalog
from logweave.sources.json_records import has_key, typed_records
from logweave.sources.tables import read_table

GOOD_SCORE = 80

SCORE_RECORD_FIELDS = [("id", "bigint"), ("name", "string"), ("age", "int"), ("score", "int")]


def good_students(infos: DataFrame, scores: DataFrame, threshold: int = GOOD_SCORE) -> DataFrame:
    """(name, age, score) for each info row and score row of equal name, score >= threshold.

    Many-to-many: repeated names multiply rows.  NULL names and NULL scores
    never qualify.  The score filter runs before the join.
    """
    good = scores.where(F.col("score") >= threshold)
    return infos.join(good, "name", "inner").select("name", "age", "score")


def typed_student_records(student_json: DataFrame) -> DataFrame:
    """Score records (JSON objects without a ``class`` key) as typed rows."""
    return typed_records(
        student_json, "value", SCORE_RECORD_FIELDS, where=~has_key(F.col("_v"), "class")
    )


def good_students_json(student_json: DataFrame, threshold: int = GOOD_SCORE) -> DataFrame:
    """Score records with a JSON-integer score >= threshold, joined to class records by name."""
    scores = typed_records(
        student_json, "value", [("name", "string"), ("score", "bigint")],
        where=has_key(F.col("_v"), "score"),
    ).where(F.col("score") >= threshold)
    classes = typed_records(
        student_json, "value", [("name", "string"), ("class", "string")],
        where=has_key(F.col("_v"), "class"),
    )
    return scores.join(classes, "name", "inner").select("name", "score", "class")


def minor_students(spark: SparkSession, infos: DataFrame, view: str = "student_infos_view",
                   max_age: int = 18) -> DataFrame:
    """Students aged ``max_age`` or younger, selected with SQL over a named view."""
    infos.createOrReplaceTempView(view)
    return spark.sql(f"SELECT name, age FROM {view} WHERE age <= :max_age",
                     args={"max_age": max_age})


def student_cogroup(infos: DataFrame, scores: DataFrame) -> DataFrame:
    """Per name of either table: all its ages and all its scores, sorted, nulls last."""
    return cogroup(infos, scores, "name", "age", "score", "ages", "scores")


def students_per_age(infos: DataFrame) -> DataFrame:
    """Student rows per age, NULL age its own group."""
    return infos.groupBy("age").agg(F.count(F.lit(1)).alias("students"))


def score_total_per_student(scores: DataFrame) -> DataFrame:
    """64-bit total of the non-NULL scores of each name."""
    return scores.groupBy("name").agg(F.sum(F.col("score").cast("long")).alias("total_score"))


def scores_by_student(scores: DataFrame) -> DataFrame:
    """Every score of each name as an ascending list, NULLs last."""
    return sorted_value_lists(scores, ["name"], "score", "scores")


def students_by_score(scores: DataFrame) -> DataFrame:
    """All score rows, highest first (NULL last), then by name, numbered 1..N."""
    order = [F.col("score").desc_nulls_last(), F.col("name").asc_nulls_last()]
    return with_position(scores.select("name", "score"), order)


def secondary_sort_students(student_json: DataFrame) -> DataFrame:
    """Typed score records by age, score, name, id (ascending, NULL last), numbered."""
    order = [F.col(c).asc_nulls_last() for c in ("age", "score", "name", "id")]
    return with_position(typed_student_records(student_json), order)


# ---------------------------------------------------------------- jobs


def good_students_catalog_job(
    spark: SparkSession,
    tables_dir: str,
    database: str = catalog.DEFAULT_DATABASE,
) -> DataFrame:
    """Load infos and scores into catalog tables, join, save ``good_student_infos``."""
    infos_name = catalog.recreate_table(spark, "student_infos", "name STRING, age INT", database)
    scores_name = catalog.recreate_table(spark, "student_scores", "name STRING, score INT", database)
    catalog.load_into_table(read_table(spark, tables_dir, "student_infos"), infos_name)
    catalog.load_into_table(read_table(spark, tables_dir, "student_scores"), scores_name)
    result = good_students(spark.table(infos_name), spark.table(scores_name))
    name = catalog.save_as_table(result, "good_student_infos", database)
    return spark.table(name)


def good_students_json_job(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find good students from JSON records and write them as JSON lines."""
    out = output_dir or scratch_path(spark, "good-students-json")
    good_students_json(read_table(spark, tables_dir, "student_json")).write.mode(
        "errorifexists"
    ).json(out)
    return spark.read.schema("name STRING, score BIGINT, class STRING").json(out)


def students_json_append_job(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the infos' names to a JSON folder and read the folder back."""
    out = output_dir or scratch_path(spark, "student-names-json")
    read_table(spark, tables_dir, "student_infos").select("name").write.mode("append").json(out)
    return spark.read.schema("name STRING").json(out)


def typed_student_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return typed_student_records(read_table(spark, tables_dir, "student_json"))


def minor_students_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return minor_students(spark, read_table(spark, tables_dir, "student_infos"))


def student_cogroup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return student_cogroup(
        read_table(spark, tables_dir, "student_infos"),
        read_table(spark, tables_dir, "student_scores"),
    )


def students_per_age_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return students_per_age(read_table(spark, tables_dir, "student_infos"))


def score_total_per_student_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return score_total_per_student(read_table(spark, tables_dir, "student_scores"))


def scores_by_student_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scores_by_student(read_table(spark, tables_dir, "student_scores"))


def students_by_score_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return students_by_score(read_table(spark, tables_dir, "student_scores"))


def secondary_sort_students_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return secondary_sort_students(read_table(spark, tables_dir, "student_json"))


# ---------------------------------------------------------------- SQL statements
# The same results stated in plain SQL over views named after the tables.

GOOD_STUDENTS_SQL = """
SELECT i.name, i.age, s.score
FROM student_infos AS i JOIN student_scores AS s ON i.name = s.name
WHERE s.score >= 80
"""


def _json_int(key: str, sql_type: str) -> str:
    return (
        f"CASE WHEN json_type(value, '$.{key}') IN ('BIGINT', 'UBIGINT') "
        f"THEN TRY_CAST(json_extract_string(value, '$.{key}') AS {sql_type}) END"
    )


def _json_text(key: str) -> str:
    return (
        f"CASE WHEN json_type(value, '$.{key}') = 'VARCHAR' "
        f"THEN json_extract_string(value, '$.{key}') END"
    )


_OBJECTS = """
SELECT value FROM student_json
WHERE json_valid(value) AND json_type(value) = 'OBJECT'
"""

TYPED_STUDENT_RECORDS_SQL = f"""
SELECT {_json_int('id', 'BIGINT')} AS id, {_json_text('name')} AS name,
       {_json_int('age', 'INTEGER')} AS age, {_json_int('score', 'INTEGER')} AS score
FROM ({_OBJECTS}) AS o
WHERE NOT json_exists(value, '$.class')
"""

GOOD_STUDENTS_JSON_SQL = f"""
WITH scores AS (
  SELECT {_json_text('name')} AS name, {_json_int('score', 'BIGINT')} AS score
  FROM ({_OBJECTS}) AS o WHERE json_exists(value, '$.score')
), classes AS (
  SELECT {_json_text('name')} AS name, {_json_text('class')} AS class
  FROM ({_OBJECTS}) AS o WHERE json_exists(value, '$.class')
)
SELECT scores.name, scores.score, classes.class
FROM scores JOIN classes ON scores.name = classes.name
WHERE scores.score >= 80
"""

MINOR_STUDENTS_SQL = "SELECT name, age FROM student_infos WHERE age <= 18"

STUDENTS_JSON_APPEND_SQL = "SELECT name FROM student_infos"

STUDENTS_PER_AGE_SQL = "SELECT age, count(*) AS students FROM student_infos GROUP BY age"

SCORE_TOTAL_PER_STUDENT_SQL = """
SELECT name, CAST(sum(score) AS BIGINT) AS total_score FROM student_scores GROUP BY name
"""

SCORES_BY_STUDENT_SQL = """
SELECT name, list(score ORDER BY score ASC NULLS LAST) AS scores
FROM student_scores GROUP BY name
"""

STUDENT_COGROUP_SQL = """
WITH a AS (
  SELECT name, list(age ORDER BY age ASC NULLS LAST) AS ages FROM student_infos GROUP BY name
), s AS (
  SELECT name, list(score ORDER BY score ASC NULLS LAST) AS scores
  FROM student_scores GROUP BY name
)
SELECT coalesce(a.name, s.name) AS name,
       coalesce(a.ages, CAST([] AS INTEGER[])) AS ages,
       coalesce(s.scores, CAST([] AS INTEGER[])) AS scores
FROM a FULL OUTER JOIN s ON a.name = s.name
"""

STUDENTS_BY_SCORE_SQL = """
SELECT row_number() OVER (ORDER BY score DESC NULLS LAST, name ASC NULLS LAST) AS position,
       name, score
FROM student_scores
"""

SECONDARY_SORT_STUDENTS_SQL = f"""
SELECT row_number() OVER (
         ORDER BY age ASC NULLS LAST, score ASC NULLS LAST, name ASC NULLS LAST,
                  id ASC NULLS LAST) AS position,
       id, name, age, score
FROM ({TYPED_STUDENT_RECORDS_SQL}) AS typed
"""
