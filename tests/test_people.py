"""Table programs over people, students and staff."""

from __future__ import annotations

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from logstats import jobs
from logstats.plans import expected_sql as E
from logstats.plans import people
from logstats.sources import files as sources
from tests.helpers import assert_same_rows, duckdb_rows, rows_of

PROGRAMS = [
    "json_scan", "project_columns", "project_computed", "filter_comparison", "group_count",
    "delimited_record_schema", "rename_column", "filter_empty_string", "filter_missing_markers",
    "filter_prefix", "sort_single_key", "sort_multi_key", "inner_self_join",
    "delimited_explicit_schema", "temp_view_sql", "parquet_scan", "first_n_rows",
]


@pytest.mark.parametrize("name", PROGRAMS)
@pytest.mark.parametrize("tables", ["sf_small", "odd"])
def test_programs_match_duckdb(spark, request, tables, name):
    root = request.getfixturevalue(tables)
    sql = getattr(E, name.upper() + "_SQL")
    assert_same_rows(rows_of(getattr(jobs, name)(spark, root)), duckdb_rows(root, sql))


def test_sorts_follow_code_points_and_null_order(spark):
    students = spark.createDataFrame(
        [(1, "B"), (2, "b"), (3, ""), (4, None), (5, "B"), (None, "B")], "id long, name string"
    )
    desc = [r["name"] for r in people.by_name_descending(students).collect()]
    assert desc == ["b", "B", "B", "B", "", None]
    multi = [(r["name"], r["id"]) for r in people.by_name_then_id_descending(students).collect()]
    assert multi == [(None, 4), ("", 3), ("B", 5), ("B", 1), ("B", None), ("b", 2)]


def test_markers_and_prefix_are_exact(spark):
    students = spark.createDataFrame(
        [(1, ""), (2, "NULL"), (3, "null"), (4, " NULL"), (5, "  "), (6, None), (7, "Bo"), (8, "bo"), (9, " Bo")],
        "id long, name string",
    )
    assert [r["id"] for r in people.name_is_empty(students).collect()] == [1]
    assert [r["id"] for r in people.name_is_missing_marker(students).collect()] == [1, 2]
    assert [r["id"] for r in people.name_starts_with(students, "B").collect()] == [7]


def test_delimited_fields_by_position(spark):
    # made-up lines: a quoted comma splits, missing and extra fields, bad ages
    lines = spark.createDataFrame(
        [("1,Ann,30",), ('2,"Lee, Jr",40',), ("3,,",), ("4,Bo",), ("x,Cy,19.5",), ("5,Di, 30",), ("6,Ed,30,extra",)],
        "line string",
    )
    got = [tuple(r) for r in people.infos_from_lines(lines).collect()]
    assert got == [
        (1, "Ann", 30), (2, '"Lee', None), (3, "", None), (4, "Bo", None), (None, "Cy", None),
        (5, "Di", None), (6, "Ed", 30),
    ]


def test_record_schema_comes_from_the_dataclass(spark):
    lines = spark.createDataFrame([("7|Bo|123|",), ("8|NULL",)], "line string")
    df = people.students_from_lines(lines)
    assert df.columns == ["id", "name", "phone", "email"]
    assert [tuple(r) for r in df.collect()] == [(7, "Bo", "123", ""), (8, "NULL", None, None)]


def test_bind_record_rejects_missing_columns(spark):
    df = spark.createDataFrame([("Ann", 3)], "name string, age int")
    with pytest.raises(people.MissingColumnsError):
        people.bind_record(df, people.PERSON_RECORD)


def test_self_join_squares_reused_ids(spark):
    students = spark.createDataFrame(
        [(1, "a", "p", "e"), (1, "b", "p", "e"), (1, "b", "p", "e"), (2, "c", "p", "e"), (None, "d", "p", "e")],
        "id long, name string, phone string, email string",
    )
    joined = people.self_join_on_id(students)
    assert joined.count() == 9 + 1
    assert joined.columns[:2] == ["l_id", "l_name"] and joined.columns[4] == "r_id"


def test_json_objects_only(spark):
    # made-up lines: valid, ragged and broken JSON
    lines = spark.createDataFrame(
        [('{"name": "A", "age": 3}',), ('{"name": " B ", "age": "27"}',), ('{"age": 27.5}',),
         ("[1, 2]",), ("",), ("not json at all",), ('{"name": "C", "age": ',), ('{"name": "\\u00e9"}',)],
        "line string",
    )
    got = [tuple(r) for r in people.people_from_json(lines).collect()]
    assert got == [("A", 3), (" B ", None), (None, None), ("é", None)]


def test_json_union_schema_from_ragged_lines(spark, workdir):
    # made-up ragged records: missing keys, a number and a string for age, junk
    lines = [
        '{"name": "A", "age": 27, "tags": ["x", "y"]}',
        '{"name": "B", "age": "27", "address": {"city": "C", "zip": "01"}}',
        '{"age": 27.5, "job": null}',
        "",
        "[1, 2]",
        "not json at all",
        '{"name": "D", "age": ',
        "{}",
    ]
    path = f"{workdir}/people.jsonl"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    df = sources.read_json_union(spark, path)
    assert df.columns == ["address", "age", "job", "name", "tags"]
    assert dict(df.dtypes)["age"] == "string"
    got = sorted(
        (tuple(tuple(v) if isinstance(v, Row) else v for v in r) for r in df.collect()), key=str
    )
    assert got == sorted(
        [
            (None, "27", None, "A", ["x", "y"]),
            (("C", "01"), "27", None, "B", None),
            (None, "27.5", None, None, None),
            (None, None, None, None, None),
        ],
        key=str,
    )


def test_json_parse_ignores_partial_result_setting(spark):
    # made-up records whose age is not an integer number
    lines = spark.createDataFrame(
        [('{"name": "A", "age": "27"}',), ('{"name": "B", "age": 27.5}',), ('{"name": "C", "age": 4}',)],
        "line string",
    )
    before = spark.conf.get("spark.sql.json.enablePartialResults")
    try:
        for setting in ("true", "false"):
            spark.conf.set("spark.sql.json.enablePartialResults", setting)
            got = [tuple(r) for r in people.people_from_json(lines).collect()]
            assert got == [("A", None), ("B", None), ("C", 4)], setting
    finally:
        spark.conf.set("spark.sql.json.enablePartialResults", before)


def test_sort_spreads_a_frequent_name_over_partitions(spark):
    # made-up students: one name on a third of the rows
    rows = [(i, "Hot" if i % 3 == 0 else f"N{i:05d}", f"p{i}", "") for i in range(30000)]
    students = spark.createDataFrame(rows, "id long, name string, phone string, email string")
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sizes = (
            people.by_name_descending(students)
            .groupBy(F.spark_partition_id().alias("p"))
            .count()
            .collect()
        )
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    assert max(r["count"] for r in sizes) < 0.25 * len(rows)
