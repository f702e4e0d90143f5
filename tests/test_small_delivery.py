"""Audit results on a small made-up delivery whose answers are worked out by hand."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from repairlens.plans import analytics, checks, findings, status
from repairlens.plans.prepare import PreparedTables
from small_delivery import delivery


@pytest.fixture(scope="module")
def tables(spark):
    return PreparedTables(delivery(spark))


def ids(df, column="step_id"):
    return sorted(r[0] for r in df.select(column).collect())


def test_units_keep_null_origin_and_missing_serial(tables):
    units = {r["RMA_dim_id"]: r["serial_number"] for r in tables.units.collect()}
    assert sorted(units) == [1, 2, 3, 4, 7, 8]
    assert units[1] == "1001" and units[7] is None


def test_latest_repair_status_ranks_time_then_id_then_undated_first(tables):
    got = {r["RMA_dim_id"]: r["Current_Repair_Status"] for r in status.latest_repair_status(tables.units, tables.repair_status).collect()}
    assert got == {1: "In Repair", 2: "Repair Close", 3: "In Repair", 4: "Repair Close", 7: None, 8: "Repair Close"}


def test_latest_rma_status(tables):
    got = {r["RMA_dim_id"]: r["Current_RMA_status"] for r in status.latest_rma_status(tables.units, tables.rma_operations).collect()}
    assert got == {1: "Receipt", 2: "Shipped", 3: "Receipt", 4: "Shipped", 7: None, 8: None}


def test_milestone_date_keeps_every_event(tables):
    rows = status.milestone_date(tables.units, tables.rma_operations).collect()
    assert len(rows) == 7
    assert Counter(r["RMA_dim_id"] for r in rows)[2] == 2


def test_milestone_date_fails_for_status_nobody_has(tables):
    with pytest.raises(ValueError):
        status.milestone_date(tables.units, tables.rma_operations, "Scrapped")


def test_status_lookup_options(tables):
    with pytest.raises(ValueError):
        status.latest_repair_status(tables.units, tables.repair_status, None, None)
    with pytest.raises(ValueError):
        status.latest_repair_status(tables.units, tables.repair_status, "serial_number")
    both = status.latest_repair_status(tables.units, tables.repair_status, "s", "d")
    assert both.columns[-2:] == ["s", "d"]


def test_duplicate_step_keys(tables):
    rows = checks.duplicate_steps(tables.process).collect()
    assert [(r["serial_number"], r["trans_seq"], r["sn_attr_code"], r["n_rows"]) for r in rows] == [("1005", 1, 1, 2)]
    assert checks.has_duplicate_steps(tables.process)


@pytest.mark.parametrize(
    "check, expected",
    [
        (checks.unknown_operation, [5, 6]),
        (checks.step_without_unit, [7, 8]),
        (checks.workorder_format, [3, 5, 6, 8]),
        (checks.shipped_in_wip, [4, 5]),
        (checks.closed_status, [5, 6]),
        (checks.missing_parameters, [3]),
        (checks.late_parameters, [2]),
    ],
)
def test_step_checks(tables, check, expected):
    assert ids(check(tables)) == expected


def test_open_unit_absent(tables):
    assert ids(checks.open_unit_absent(tables), "RMA_dim_id") == [3]


def test_current_operation_coverage(tables):
    assert ids(checks.current_operation_coverage(tables), "RMA_dim_id") == [3, 7]


def test_freshness(tables):
    row = checks.freshness(tables.extracts.process_steps, "2023-08-24").collect()[0]
    assert row["stale"] is True and row["latest_activity"] == dt.datetime(2023, 8, 4, 9, 0)
    assert checks.freshness(tables.extracts.process_steps, "2023-08-04").collect()[0]["stale"] is False


def test_open_unit_absent_grace(tables):
    assert checks.open_unit_absent_grace(tables, "2023-08-24").count() == 0
    assert ids(checks.open_unit_absent_grace(tables, "2023-08-26"), "RMA_dim_id") == [3]


def test_fused_findings_equal_the_union_of_checks(tables):
    fused = findings.step_findings(tables).collect()
    by_check = findings.step_findings_by_check(tables).collect()
    assert len(fused) == 14
    assert Counter(map(tuple, fused)) == Counter(map(tuple, by_check))


def test_group_failures(tables):
    grouped = findings.group_failures(findings.step_findings(tables)).collect()
    assert len(grouped) == 7
    labels = {r["step_id"]: r["dh_failure"] for r in grouped}
    assert labels[5] == "Unknown operation | Incorrect workorder format | Repair Close status incorrect | Oracle shipped units still in WIP"
    assert len(findings.group_failures(findings.step_findings(tables), drop_null_keys=True).collect()) == 3


def test_new_cases_recognise_rows_with_nulls(tables):
    found = findings.step_findings(tables)
    previous = findings.step_findings(tables, ["unknown_operation", "step_without_unit"])
    assert findings.new_cases(found, previous).count() == 10
    assert findings.new_cases(found, found).count() == 0


def test_new_cases_guarded(tables):
    found = findings.step_findings(tables)
    previous = findings.step_findings(tables, ["unknown_operation", "step_without_unit"])
    assert findings.new_cases_guarded(found, previous).count() == 10
    assert findings.new_cases_guarded(found, previous, require_same_labels=True).count() == 0
    assert findings.new_cases_guarded(found, previous.limit(0)).count() == 14
    with pytest.raises(ValueError):
        findings.new_cases_guarded(found, previous.drop("status"))


def test_fetch_head_and_limits(tables):
    found = findings.step_findings(tables)
    head = findings.fetch_head(found, 3).collect()
    assert [r["step_id"] for r in head] == [2, 3, 3]
    assert findings.fetch_head(found, 0).count() == 14
    with pytest.raises(ValueError):
        findings.fetch_head(found, -1)


def test_fetch_sample_is_a_repeatable_sub_bag(tables):
    found = findings.step_findings(tables)
    whole = Counter(map(tuple, found.collect()))
    first = Counter(map(tuple, findings.fetch_sample(found, 5, seed=3).collect()))
    again = Counter(map(tuple, findings.fetch_sample(found.repartition(5), 5, seed=3).collect()))
    assert sum(first.values()) == 5 and first == again
    assert not first - whole
    assert findings.fetch_sample(found, 100).count() == 14
    assert findings.fetch_sample(found, 0).count() == 14


def test_count_by_rule_has_every_rule(spark, tables):
    counts = {r["dh_failure"]: r["n_rows"] for r in findings.count_by_rule(spark, findings.step_findings(tables), findings.unit_findings(tables)).collect()}
    assert len(counts) == 8
    assert counts["Unknown operation"] == 2 and counts["Absent from FITS"] == 1


def test_unit_current_state(tables):
    rows = {r["RMA_dim_id"]: r for r in analytics.unit_current_state(tables).collect()}
    assert rows[1]["n_steps"] == 3 and rows[2]["last_shipped"] == dt.datetime(2023, 8, 6)
    assert rows[3]["first_receipt"] == dt.datetime(2023, 8, 23) and rows[3]["n_steps"] == 0
