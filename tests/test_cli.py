from tradelens.__main__ import _typed, available_jobs
from tradelens import jobs


def test_every_job_is_runnable_by_name():
    names = available_jobs()
    for expected in ("trade_summary_per_country", "top_exporters", "refresh_trade_tables", "landing_progress"):
        assert expected in names
    assert "_flows" not in names


def test_integer_parameters_are_typed():
    assert _typed(jobs.top_exporters, "n", "3") == 3
    assert _typed(jobs.refresh_trade_tables, "revision", "HS17") == "HS17"


def test_scale_settings_grow_with_the_input():
    from tradelens.session import scale_settings

    small = scale_settings(10 * 1024**3, 8)
    huge = scale_settings(100 * 1024**4, 8000)
    assert int(small["spark.sql.shuffle.partitions"]) == 16
    assert int(huge["spark.sql.shuffle.partitions"]) == 100 * 1024
    assert huge["spark.sql.adaptive.skewJoin.enabled"] == "true"
