"""Job arguments and the shared checkpoint folder."""

from __future__ import annotations

import pytest

from revista.plans.cli import job_arguments
from revista.session import checkpoint_root, scratch_path


def test_job_arguments_fill_defaults_in_order():
    got = job_arguments(["src", "lake"], ["source", "lake", "table"], {"source": "a", "lake": "b", "table": "t"}, "usage")
    assert got == {"source": "src", "lake": "lake", "table": "t"}


def test_job_arguments_reject_extra_ones():
    with pytest.raises(SystemExit) as exit_info:
        job_arguments(["a", "b", "c"], ["one", "two"], {}, "usage")
    assert exit_info.value.code == 1


def test_checkpoint_root_reads_the_session_setting(spark):
    root = checkpoint_root(spark)
    assert root.removeprefix("file:").startswith(spark.conf.get("spark.checkpoint.dir").removeprefix("file:"))
    first, second = scratch_path(spark, "x"), scratch_path(spark, "x")
    assert first != second and first.startswith(root)
