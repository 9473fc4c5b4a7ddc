import re
import runpy
import sys
from pathlib import Path

from docketbell.llm.queries import JOBS, read_table


def test_cli_runs_corpus_job_by_name(spark, small_dir, out_dir, monkeypatch):
    monkeypatch.setattr(
        sys,
        "argv",
        ["docketbell.llm", "benchmark_overlap", small_dir, "--save", out_dir],
    )
    runpy.run_module("docketbell.llm")
    assert (
        spark.read.parquet(out_dir).count()
        == read_table(spark, small_dir, "documents").count()
    )


def test_readme_lists_all_corpus_jobs():
    readme = (Path(__file__).parents[2] / "README.md").read_text(encoding="utf-8")
    assert {job.__name__ for job in JOBS} <= set(re.findall(r"`(\w+)`", readme))
