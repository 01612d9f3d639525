"""The command line lists every job and runs one."""

from __future__ import annotations

from martworks.__main__ import available_jobs, main
from martworks.session import SCALE_SETTINGS, with_scale_settings


def test_lists_every_job(capsys):
    jobs = available_jobs()
    assert {"build_sales_mart", "revenue_by_category", "load_user_batches", "order_feed_dedup_stream"} <= set(jobs)
    main(["list"])
    listed = capsys.readouterr().out.splitlines()
    assert len(listed) == len(jobs)
    assert all(len(line.split(None, 1)) == 2 for line in listed)


def test_runs_a_job_and_writes_parquet(spark, data_root, tmp_path):
    out = str(tmp_path / "top")
    main(["run", "top_products", f"{data_root}/sf0.001", "--out", out])
    assert spark.read.parquet(out).count() == 10


def test_scale_settings_apply_to_a_builder():
    class Recorder:
        def __init__(self):
            self.seen = {}

        def config(self, key, value):
            self.seen[key] = value
            return self

    assert with_scale_settings(Recorder()).seen == SCALE_SETTINGS
