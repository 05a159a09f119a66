"""Table programs over the people, student and staff records.

Projections, filters, sorts, counts, joins and SQL over parsed records, each
a single DataFrame plan. The records come from three exports:

* people: JSON Lines with ``name`` and ``age`` (and optional fields);
* students: ``id|name|phone|email`` lines;
* infos: ``id,name,age`` lines;

and from the staff catalog table ``emp`` and a departments table.
"""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logstats.operators.skewjoin import join_with_hot_keys
from logstats.sources.delimited import parse_delimited, schema_of_record
from logstats.sources.files import parse_json_objects

# All fields of the people export; age is text because its values mix numbers and strings.
EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("address", T.StructType([T.StructField("city", T.StringType()), T.StructField("zip", T.StringType())])),
        T.StructField("age", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("job", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("tags", T.ArrayType(T.StringType())),
    ]
)

# People records as read from JSON: age is an integer number or null.
PEOPLE_SCHEMA = T.StructType(
    [T.StructField("name", T.StringType()), T.StructField("age", T.LongType())]
)

# Comma-delimited people records, with the schema stated up front.
INFO_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("age", T.IntegerType()),
    ]
)


@dataclasses.dataclass
class Student:
    """A student record of the pipe-delimited export."""

    id: int
    name: str
    phone: str
    email: str


# Typed record that CSV people rows are bound to.
PERSON_RECORD = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("job", T.StringType()),
    ]
)


# ------------------------------------------------------------------ parsing


def people_from_json(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """People records ``name, age`` from JSON texts; non-object lines give no row."""
    return parse_json_objects(lines, line_col, PEOPLE_SCHEMA)


def infos_from_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``id, name, age`` from comma-delimited lines (explicit schema)."""
    return parse_delimited(lines, line_col, ",", INFO_SCHEMA)


def students_from_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``id, name, phone, email`` from pipe-delimited lines; schema from :class:`Student`."""
    return parse_delimited(lines, line_col, "|", schema_of_record(Student))


# ----------------------------------------------------- projections, filters


def names(people: DataFrame) -> DataFrame:
    """Only the name column."""
    return people.select("name")


def age_in_ten_years(people: DataFrame) -> DataFrame:
    """``name, age2`` with ``age2 = age + 10``; a null age stays null."""
    return people.select("name", (F.col("age") + 10).alias("age2"))


def rename_name(students: DataFrame) -> DataFrame:
    """``id, student_name``."""
    return students.select("id", F.col("name").alias("student_name"))


def older_than(people: DataFrame, age: int = 19) -> DataFrame:
    """Rows with ``age`` strictly greater than ``age``; null ages drop out."""
    return people.where(F.col("age") > age)


def name_is_empty(students: DataFrame) -> DataFrame:
    """Students whose name is exactly ``''``; the predicate is SQL text."""
    return students.where("name = ''")


# Texts that mark a missing name in the student export.
MISSING_NAME_MARKERS = ("", "NULL")


def name_is_missing_marker(students: DataFrame) -> DataFrame:
    """Students whose name is ``''`` or the upper-case text ``NULL``; a real null does not match."""
    return students.where(F.col("name").isin(*MISSING_NAME_MARKERS))


def name_starts_with(students: DataFrame, prefix: str = "B") -> DataFrame:
    """Students whose name starts with ``prefix``, case-sensitive."""
    return students.where(F.col("name").startswith(prefix))


def count_by_age(people: DataFrame) -> DataFrame:
    """Rows per age; the null age is one group."""
    return people.groupBy("age").count()


# ------------------------------------------------------------------- sorts


def _tie_breakers(df: DataFrame, used: list[str]) -> list:
    """The remaining columns as ascending sort keys.

    A global sort range-partitions its input, and rows with equal keys always
    land in the same range; with one name on a third of all rows, that range
    is a third of the data in one task. The order among equal names is free,
    so the other columns are added as keys and the range boundaries can fall
    inside a frequent name.
    """
    return [F.col(c).asc_nulls_last() for c in df.columns if c not in used]


def by_name_descending(students: DataFrame) -> DataFrame:
    """Students by name descending (code point order), null names last."""
    return students.orderBy(F.col("name").desc_nulls_last(), *_tie_breakers(students, ["name"]))


def by_name_then_id_descending(students: DataFrame) -> DataFrame:
    """Students by name ascending (nulls first), then id descending (nulls last)."""
    return students.orderBy(
        F.col("name").asc_nulls_first(),
        F.col("id").desc_nulls_last(),
        *_tie_breakers(students, ["name", "id"]),
    )


def first_rows(df: DataFrame, n: int) -> DataFrame:
    """The first ``n`` rows of ``df`` in its order (after a sort, a top-k)."""
    return df.limit(n)


# ----------------------------------------------------------- typed records


class MissingColumnsError(ValueError):
    """The DataFrame lacks columns the record type needs."""


def bind_record(df: DataFrame, record: T.StructType) -> DataFrame:
    """Bind columns to a record type by name, casting to its field types.

    A column the record needs but the DataFrame lacks is an error rather than
    a column of nulls.
    """
    missing = [f.name for f in record.fields if f.name not in df.columns]
    if missing:
        raise MissingColumnsError(f"record fields without a column: {missing}")
    return df.to(record)


def map_to_name(records: DataFrame) -> DataFrame:
    """Map each record to its name (a projection; Spark needs no Python function for it)."""
    return records.select("name")


# ------------------------------------------------------------------- joins


def self_join_on_id(students: DataFrame) -> DataFrame:
    """Every pair of rows with equal, non-null ``id``, each row with itself too.

    Columns of the left row are prefixed ``l_``, of the right row ``r_``. An
    id reused by many rows yields the square of its rows; such ids are salted
    over many tasks (:mod:`logstats.operators.skewjoin`).
    """
    left = students.select(*[F.col(c).alias(f"l_{c}") for c in students.columns])
    right = students.select(*[F.col(c).alias(f"r_{c}") for c in students.columns])
    return join_with_hot_keys(left, right, ["l_id"], ["r_id"])


# Rows below which the departments side is broadcast to every task.
DEPARTMENTS_BROADCAST_LIMIT = 100_000


def staff_with_department(
    emp: DataFrame, dept: DataFrame, dept_key: str = "deptno", broadcast_limit: int = DEPARTMENTS_BROADCAST_LIMIT
) -> DataFrame:
    """Inner join of staff to departments on department number.

    Columns ``empno, ename, deptno, dname``. The departments side is
    broadcast only after counting it under ``broadcast_limit``; a larger one
    is shuffle-joined.
    """
    d = dept.select(F.col(dept_key).alias("_dept_no"), F.col("dname"))
    if d.limit(broadcast_limit + 1).count() <= broadcast_limit:
        d = F.broadcast(d)
    return emp.join(d, emp["deptno"] == d["_dept_no"], "inner").select(
        "empno", "ename", "deptno", "dname"
    )


# --------------------------------------------------------------------- SQL

# People older than 30, over a view named by the caller.
OLDER_THAN_30_SQL = "SELECT * FROM {view} WHERE age > 30"


def older_than_30_in_sql(spark: SparkSession, infos: DataFrame, view: str = "infos") -> DataFrame:
    """Register ``infos`` as a temporary view and select ages over 30 in SQL."""
    infos.createOrReplaceTempView(view)
    return spark.sql(OLDER_THAN_30_SQL.format(view=view))


# Number, name and salary of every employee of a staff table.
STAFF_PAY_SQL = "SELECT empno, ename, sal FROM {table}"


def staff_pay_in_sql(spark: SparkSession, table: str = "emp") -> DataFrame:
    """Select number, name and salary from a catalog table in SQL."""
    return spark.sql(STAFF_PAY_SQL.format(table=table))
