"""Physical plan shapes: pruning, pushdown, join strategy, per-group limits, no Python."""

from __future__ import annotations

from logstats import jobs
from logstats.plans import publish
from logstats.sinks import files as sinks
from logstats.sources.parquet import read_fact_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan(spark, sf_small):
    plan = _plan(jobs.city_top_videos(spark, sf_small))
    assert "WindowGroupLimit" in plan
    assert "BroadcastHashJoin" in plan and "NestedLoop" not in plan
    assert not any(node in plan for node in PYTHON_NODES)
    # only the line column of the formatted log is read
    assert "ReadSchema: struct<line:string>" in plan


def test_every_log_query_stays_in_the_jvm(spark, sf_small):
    for name in ["format_access_log", "clean_access_log", "ingest_raw_access_log", "late_lines_by_day",
                 "video_visits", "top_visitors_by_traffic", "daily_traffic_summary", "json_scan",
                 "delimited_record_schema", "delimited_explicit_schema"]:
        plan = _plan(getattr(jobs, name)(spark, sf_small))
        assert not any(node in plan for node in PYTHON_NODES), name


def test_top_videos_overall_limits_before_ranking(spark, sf_small):
    assert "TakeOrderedAndProject" in _plan(jobs.top_videos_overall(spark, sf_small))


def test_daily_slice_is_pruned_and_pushed(spark, sf_small, workdir):
    sinks.write_partitioned_parquet(jobs.access_facts(spark, sf_small), f"{workdir}/f")
    facts = read_fact_table(spark, f"{workdir}/f", "20240315").select("day", "cms_type", "city", "cms_id", "traffic")
    plan = _plan(publish.city_video_aggregate(facts.where("day = '20240315'")))
    assert "PartitionFilters: [isnotnull(day" in plan and "20240315" in plan
    assert "PushedFilters: [IsNotNull(cms_type), EqualTo(cms_type,video)]" in plan
    assert "ReadSchema: struct<cms_type:string,cms_id:bigint,traffic:bigint,city:string>" in plan


def test_parquet_scan_reads_two_columns(spark, sf_small):
    plan = _plan(jobs.parquet_scan(spark, sf_small))
    assert "ReadSchema: struct<name:string,favorite_color:string>" in plan


def test_dedupe_aggregates_before_the_shuffle(spark, sf_small):
    plan = _plan(jobs.dedupe_access_lines(spark, sf_small))
    assert plan.count("HashAggregate") >= 2 or plan.count("SortAggregate") >= 2


def test_ingest_is_one_narrow_pass(spark, sf_small):
    plan = _plan(jobs.ingest_raw_access_log(spark, sf_small))
    # the only exchange is the broadcast of the range table: no shuffle
    assert plan.count("Exchange ") == plan.count("BroadcastExchange") == 1
    # the time is parsed once and the line split once per line
    assert plan.count("to_timestamp") == 1
    assert plan.count("split(line") == 1
