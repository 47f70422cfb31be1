"""Physical plans: pruned scans, pushed filters, no row-at-a-time Python, map-side combining."""

from __future__ import annotations

import re

import pytest

from fairsketch.plans import clustering, frequency
from tests.support import data_dir


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize(
    "query",
    [
        frequency.item_frequencies,
        frequency.batch_profile,
        frequency.item_line_rejects,
        frequency.count_min_by_hour,
        frequency.replay_audit,
        clustering.group_counts,
        clustering.assign_clusters,
        clustering.fair_objective,
        clustering.zone_group_costs,
        clustering.point_duplicates_profile,
    ],
)
def test_no_python_rows(spark, capsys, query):
    plan = _plan(query(spark, data_dir("sf0.001")), capsys)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_stream_scan_reads_two_columns(spark, capsys):
    plan = _plan(frequency.item_frequencies(spark, data_dir("sf0.001")), capsys)
    assert "ReadSchema: struct<seq:bigint,value:string>" in plan


def test_counting_combines_before_the_shuffle(spark, capsys):
    plan = _plan(frequency.item_frequencies(spark, data_dir("sf0.001")), capsys)
    assert "partial_count" in plan
    exchanges = [line for line in plan.splitlines() if re.match(r"^\(\d+\) Exchange", line)]
    assert len(exchanges) == 2  # de-duplication by seq, then counts by item


def test_point_scan_prunes_columns(spark, capsys):
    plan = _plan(clustering.fair_objective(spark, data_dir("sf0.001")), capsys)
    assert "ReadSchema: struct<grp:string,point:array<float>>" in plan or "ReadSchema: struct<grp:string,point:array<double>>" in plan


def test_start_set_filter_reaches_the_scan(spark, capsys):
    from fairsketch.sources import tables

    plan = _plan(tables.start_centers(spark, data_dir("sf0.001"), "k8"), capsys)
    assert "PushedFilters: [IsNotNull(center_set), EqualTo(center_set,k8)]" in plan


def test_assignment_is_narrow(spark, capsys):
    plan = _plan(clustering.assign_clusters(spark, data_dir("sf0.001")), capsys)
    assert "Exchange" not in plan.split("===== Subqueries =====")[0]
    assert "Join" not in plan
