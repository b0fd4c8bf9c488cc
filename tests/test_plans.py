"""Plan shape of the snapshot job: JVM-only, parsed once, filters and
column pruning at the scan."""

import os

from vidsnap.operators import snapshots as snap
from vidsnap.plans import jobs
from vidsnap.sources.tables import load


def _explain(df, capsys, mode):
    df.explain(mode=mode)
    return capsys.readouterr().out


def test_snapshot_plan(spark, data_root, capsys):
    tables = os.path.join(data_root, "sf0.001")
    df = snap.post_snapshots(load(spark, tables, "captures"), load(spark, tables, "manifest"), "2024-09-18")
    extended = _explain(df, capsys, "extended")
    optimized = extended.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
    assert optimized.count("parseJson") == 1
    formatted = _explain(df, capsys, "formatted")
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in formatted
    assert "StringContains(file_path,/2024-09-18/raw_data/)" in formatted
    assert "EqualTo(job_date,2024-09-18)" in formatted
    assert "ReadSchema: struct<file_path:string,share_url:string,data:string>" in formatted


def test_top_posts_limit_runs_before_the_shuffle(spark, data_root, capsys):
    df = jobs.top_posts_weekly(spark, os.path.join(data_root, "sf0.001"))
    assert "WindowGroupLimit" in _explain(df, capsys, "formatted")


def test_staged_job_reads_its_staged_copy(spark, data_root, tmp_path, capsys):
    df = jobs.post_snapshots(spark, os.path.join(data_root, "sf0.001"), output_dir=str(tmp_path))
    assert "parseJson" not in _explain(df, capsys, "extended")
    assert (tmp_path / "quarantine").is_dir() and (tmp_path / "classified").is_dir()
