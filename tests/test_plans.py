"""Plans keep their filters at the Parquet scan and read only needed columns."""

from __future__ import annotations

import pytest

from feedlens.plans import experiment_jobs, reporting


@pytest.mark.parametrize("job, columns", [
    (reporting.kpi_yesterday, {"user_id", "action", "time"}),
    (experiment_jobs.user_ctr, {"user_id", "action", "time", "exp_group"}),
])
def test_time_filter_reaches_scan(spark, sf001, capsys, job, columns):
    job(spark, sf001).explain("formatted")
    plan = capsys.readouterr().out
    scan = plan[plan.index("Scan parquet"):]
    pushed = scan[scan.index("PushedFilters"):].splitlines()[0]
    assert "GreaterThanOrEqual(time" in pushed and "LessThan(time" in pushed
    read_schema = scan[scan.index("ReadSchema"):].splitlines()[0]
    fields = {part.split(":")[0] for part in read_schema.split("struct<")[1].rstrip(">").split(",")}
    assert fields == columns


def test_model_groups_keep_an_explicit_partition_count(spark, sf001, capsys):
    from feedlens.plans import forecast_jobs

    df = forecast_jobs.damping_tuning(spark, sf001)
    df.collect()
    df.explain("formatted")
    plan = capsys.readouterr().out
    # The groups are hash-partitioned with an explicit count, which adaptive
    # execution keeps instead of coalescing the small shuffle into one task.
    assert "REPARTITION_BY_NUM" in plan
    assert "FlatMapGroupsInPandas" in plan
