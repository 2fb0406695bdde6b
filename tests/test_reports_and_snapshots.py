"""Published reports and monthly snapshots, read back from where they were written."""

from __future__ import annotations

import tempfile
from datetime import date

import pytest
from builders import LAST, THIS, loaded, worked_example

from waivra.plans import report, report_resume, snapshot
from waivra.plans.scenarios import BRIDGE_STEPS
from waivra.sources.extracts import read_extracts

NEXT = date(2025, 1, 31)


@pytest.fixture(scope="module")
def three_months(spark):
    """The worked example with its closing month repeated as a third one."""
    def again(month_at):
        def add(rows):
            return rows + [tuple(NEXT if i == month_at or (v == THIS and month_at == 0) else v for i, v in enumerate(r))
                           for r in rows if r[month_at] == THIS]
        return add
    return worked_example(spark, {
        **dict.fromkeys(("policies", "waiver_dates", "product_mapping", "basic_premiums", "rider_premiums"), again(1)),
        "mortality": again(3), "assumptions": again(0)})


def _read(spark, folder, table):
    stamps = ("run_id", "calculation_timestamp")
    return [r.asDict() for r in spark.read.parquet(f"{folder}/{table}").drop(*stamps).collect()]


def test_resumed_reports_equal_single_ones(spark, three_months):
    root, ex = tempfile.mkdtemp(prefix="run-", dir="/tmp"), read_extracts(spark, three_months)
    assert report_resume.resume_movement_reports(spark, ex, root, max_pairs=1) == 1
    assert report_resume.resume_status(spark, ex, root).count() == 1
    assert report_resume.resume_movement_reports(spark, ex, root) == 1
    assert report_resume.resume_movement_reports(spark, ex, root) == 0
    status = {r.last_month: r for r in report_resume.resume_status(spark, ex, root).collect()}
    assert [status[m].outcome for m in (LAST, THIS)] == ["written", "written"]
    for last, this in ((LAST, THIS), (THIS, NEXT)):
        pair = f"{root}/written/{last:%Y%m%d}_{this:%Y%m%d}"
        single = report.run_movement_report(spark, three_months, last, this, root=f"{root}/single-{this}")
        for table in report.REPORT_TABLES:
            assert _read(spark, pair, table) == _read(spark, single, table), table
            assert spark.read.parquet(f"{pair}/{table}").columns == spark.read.parquet(f"{single}/{table}").columns
        assert [r["scenario"] for r in _read(spark, pair, "Scenario_Totals")] == list(BRIDGE_STEPS)
        [run_id] = {r.run_id for r in spark.read.parquet(f"{pair}/Movement_Per_Policy").select("run_id").collect()}
        assert run_id.startswith(f"aom_{this:%Y%m}_")
        assert status[last].movement_rows == len(_read(spark, pair, "Movement_Per_Policy"))


def test_snapshot_has_declared_types(spark):
    """Ages that arrive as text become numbers; what can't be parsed is counted and null."""
    folder = worked_example(spark, {
        "basic_premiums": lambda rows: rows + [("P1", THIS, "n/a", loaded(THIS)), ("P1", THIS, None, loaded(THIS))],
        "waiver_dates": lambda rows: rows + [("P1", THIS, "31/12/2024", "2024-12-31 00:00:00", loaded(THIS))]})
    ex = read_extracts(spark, folder)
    ex = ex.replace(policies=ex.policies.withColumn("Insured_Age_at_entry", ex.policies.Insured_Age_at_entry.cast("string")))
    written = snapshot.conformed_snapshot(ex, THIS)
    assert dict(written["policies"].dtypes)["Insured_Age_at_entry"] == "double"
    assert {r.Insured_Age_at_entry for r in written["policies"].where("policy_number = 'P9'").collect()} == {43.0}
    assert dict(written["basic_premiums"].dtypes)["ANN_REG_PREM_CCY"] == "double"
    assert written["waiver_dates"].schema["Waived_End_Date"].dataType.simpleString() == "date"
    counts = {r.table_name: (r.rows_read, r.bad_values) for r in snapshot.load_snapshot_job(spark, folder, THIS).collect()}
    assert counts["basic_premiums"] == (11, 1) and counts["waiver_dates"] == (10, 1)
    assert counts["assumptions"] == (1, 0) and counts["mortality"] == (5, 0) and len(counts) == 7
