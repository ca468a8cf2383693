"""Physical plans: built-in expressions only, pruned scans, bounded top-k."""

import pytest

from isotherm.plans import batch, ingest

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

BATCH_JOBS = [
    batch.station_stats,
    batch.regional_stats,
    batch.regional_distinct_stations,
    batch.station_stats_by_type,
    batch.daily_station_extremes,
    batch.decode_readings,
    batch.dedup_station_stats,
    batch.reporting_sessions,
    batch.cell_percentiles,
    batch.approx_stations_per_cell,
    batch.hottest_stations_daily,
    batch.fit_diurnal_cycle,
    batch.forecast_next_hour,
    batch.baseline_anomalies,
    batch.station_coverage,
    batch.station_name_changes,
    batch.monitor_replay,
    ingest.history_backfill,
    ingest.regional_daily_means,
    ingest.observation_gaps,
    ingest.daily_temperature_range,
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[j.__name__ for j in BATCH_JOBS])
def test_no_python_in_batch_plans(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_topic_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(batch.station_stats(spark, small_dir))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<topic:string,partition:int,offset:bigint,value:binary>" in scan


@pytest.mark.parametrize("job", [batch.hottest_stations_daily, ingest.cap_per_station])
def test_top_k_is_limited_before_the_shuffle(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert plan.count("WindowGroupLimit") >= 2, plan


def test_whole_data_never_meets_in_one_partition(spark, small_dir):
    for job in (batch.late_rows_report, batch.reporting_sessions, batch.hottest_stations_daily):
        df = job(spark, small_dir)
        df.write.format("noop").mode("overwrite").save()
        plan = _plan(df)
        single = [i for i, line in enumerate(plan.splitlines()) if "SinglePartition" in line]
        # The only single-partition step allowed is the late-row report's
        # carry table, which holds one row per block.
        assert len(single) <= 1, plan
        if single:
            assert job is batch.late_rows_report


def test_catalog_join_is_broadcast_only_after_measuring(spark, small_dir):
    df = ingest.build_readings(spark, small_dir)
    before = _plan(df)
    df.write.format("noop").mode("overwrite").save()
    after = _plan(df)
    # No hint forces the broadcast; adaptive execution picks it once the
    # catalog's size is known.
    assert "broadcast" not in df._jdf.queryExecution().logical().toString().lower()
    assert "BroadcastHashJoin" in after, after
    assert "isFinalPlan=false" in before


def test_command_line_writes_a_job_result(spark, small_dir):
    import tempfile

    from isotherm.__main__ import main
    from isotherm.plans import JOBS

    out = tempfile.mkdtemp(prefix="isotherm-cli-") + "/result"
    assert main(["topic_offset_summary", small_dir, out]) == 0
    written = spark.read.parquet(out)
    assert written.count() == JOBS["topic_offset_summary"](spark, small_dir).count() > 0
