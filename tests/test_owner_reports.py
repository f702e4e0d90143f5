"""Reports for the data owners and past runs, on made-up rows with answers worked out by hand or by brute force."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

import repairlens.plans.audit as audit
import small_delivery as small
from repairlens.plans import findings, links, status, steps, timeline
from repairlens.plans.prepare import PreparedTables
from repairlens.sources.case_store import CaseStore
from repairlens.sources.csv_io import EXPORT_NA_TOKENS
from repairlens.sources.extracts import Extracts, load_extracts, typed_extract
from repairlens.sources.schemas import EXTRACTS, STEP_CASE_SCHEMA, UNIT_CASE_SCHEMA
from test_repeated_runs import changed

DATES = ["2023-08-02", "2023-08-03", "2023-08-05"]
STEP_HEAD = small.PROCESS.split("\n")[0]


def as_of(spark, day) -> Extracts:
    tables = small.delivery(spark).as_dict()
    tables["process_steps"] = tables["process_steps"].filter(F.col("datetime_checkin") < F.lit(str(day)).cast("timestamp_ntz"))
    return Extracts(**tables)


def test_history_rebuild_goes_on_after_a_stop(spark, scratch):
    rows = lambda df: sorted(map(str, df.collect()))
    whole = rows(audit.rebuild_case_history(CaseStore(spark, f"{scratch}/a"), DATES, lambda d: as_of(spark, d)))
    assert {r.split("file_date=")[1] for r in whole} == {f"datetime.date(2023, 8, {d}))" for d in (2, 3, 5)}

    asked = []

    def stops(day):
        asked.append(str(day))
        if str(day) == DATES[1]:
            raise RuntimeError("stopped")
        return as_of(spark, day)

    store = CaseStore(spark, f"{scratch}/b")
    with pytest.raises(RuntimeError):
        audit.rebuild_case_history(store, DATES, stops)
    first = store.history().inputFiles()
    assert rows(audit.rebuild_case_history(store, DATES, lambda d: asked.append(str(d)) or as_of(spark, d))) == whole
    assert asked == [*DATES[:2], *DATES[1:]]
    assert set(first) <= set(store.history().inputFiles())
    assert rows(audit.rebuild_case_history(store, DATES, lambda d: as_of(spark, d), again=True)) == whole


def test_updated_history_stays_readable_after_a_rerun(spark, scratch):
    store = CaseStore(spark, scratch)
    found = findings.step_findings(PreparedTables(small.delivery(spark)))
    once = audit.update_case_history(spark, found, store, DATES[0])
    again = audit.update_case_history(spark, found, store, DATES[0])
    assert once.count() == again.count() == store.history().count() > 0


def test_review_marks_new_labels(spark):
    def case(step, label, day):
        return {"step_id": step, "trans_seq": 1, "sn_attr_code": 1, "dh_failure": label, "file_date": day}

    rows = [(1, "b", 0), (1, "a", 2), (1, "b", 2), (1, "b", 2), (1, "b", 1), (2, "a", 0), (2, "a", 2), (3, "a", 1)]
    dates = [dt.date(2025, 1, d) for d in (1, 8, 15)]
    history = spark.createDataFrame([case(s, x, dates[d]) for s, x, d in rows], STEP_CASE_SCHEMA)
    review = lambda d: {r.step_id: (r.labels, r.new_labels, r.first_seen.day) for r in findings.review_run(history, d).collect()}
    assert review("2025-01-15") == {1: (["a", "b"], ["a"], 1), 2: (["a"], ["a"], 1)}
    assert review("2025-01-01") == {1: (["b"], ["b"], 1), 2: (["a"], ["a"], 1)}


def test_clean_steps_and_quarantine_hold_each_step_once(spark, scratch):
    lines = ["1,7.0,,1,1,RMA01,,,", "2,7,,1,1,RMA01,,,", "3,7 ,,1,1,RMA01,,,", "4,,,1,1,RMA01,,,", "5,,,1,1,RMA01,,,", "6,,,2,1,RMA01,,,"]
    table = typed_extract(small.text_frame(spark, "\n".join([STEP_HEAD, *lines, lines[2], lines[0]])), EXTRACTS["process_steps"])
    for rows in (table, table.union(table)):
        assert sorted(r.step_id for r in steps.publish_clean_steps(spark, rows, scratch).collect()) == [3, 6]
        stored = spark.read.parquet(scratch).select("step_id", "kind").collect()
        assert sorted(map(tuple, stored)) == [(i, "published" if i in (3, 6) else "quarantine") for i in range(1, 7)]


def test_unmatched_steps_meet_the_latest_receipt(spark):
    text = "\n".join([
        STEP_HEAD,
        "1,1005,RMA1-1005,1,1,RMA01,,2023-08-10 00:00:00,",  # unit 5 is at another site; received on the 10th
        "2,1005,RMA1-1005,2,1,RMA01,,2023-08-09 23:00:00,",  # a day too early for it
        "3,1005,RMA3000000005-1005,3,1,RMA01,,,",  # its own RMA number needs no receipt
        "4,,RMA3000000005-1,4,1,RMA01,,2023-09-01 00:00:00,", "1,1005,RMA1-1005,1,1,RMA01,,2023-08-10 00:00:00,",
    ])
    t = PreparedTables(changed(spark, process_steps=text, rma_operations="id,process_status,date,RMA_dim_id\n1,Receipt,2023-08-10,5\n2,Receipt,2023-08-12,5\n"))
    got = {r.step_id: (r.suggested_id, r.suggested_rma_number, r.FA_location) for r in links.trace_unmatched_steps(t).collect()}
    five = (5, 3000000005, "OTH")
    assert got == {1: five, 2: (None, None, None), 3: five, 4: (None, None, None)}


def test_broken_links_of_the_small_delivery(spark, scratch):
    got = {r.table_name: (r.n_rows, r.n_orphans, r.n_missing) for r in links.broken_links(spark, small.delivery(spark), scratch).collect()}
    # Unit 7 names serial 99, which doesn't exist; every reading and log entry has its parent.
    assert got == {"parameter_readings": (4, 0, 0), "rma_dim": (8, 1, 1), "rma_operations": (6, 0, 0), "repair_status": (8, 0, 0)}
    assert [r.id for r in spark.read.parquet(f"{scratch}/rma_dim").collect()] == [7]


def test_timeline_of_one_unit(spark):
    day = dt.date(2023, 9, 1)
    cases = spark.createDataFrame([{"step_id": 4, "serial_number": "1002", "rma_number": 3000000002, "trans_seq": 1, "sn_attr_code": 1, "dh_failure": "x", "file_date": day}] * 2, STEP_CASE_SCHEMA)
    units = spark.createDataFrame([(2, None, None, "y", day)], UNIT_CASE_SCHEMA)
    rows = timeline.unit_timeline(PreparedTables(small.delivery(spark)), cases, units).filter("RMA_dim_id = 2").collect()
    assert {(r.serial_number, r.rma_number) for r in rows} == {("1002", 3000000002)}
    assert sorted((f"{r.event_time:%m-%d %H}", r.source, r.event, r.ref_id) for r in rows) == sorted([
        ("08-02 08", "check-in", "RMA08", 4), ("08-02 09", "check-out", "RMA08", 4), ("08-02 10", "check-in", "RMA99", 5), ("08-02 11", "check-out", "RMA99", 5),
        ("08-05 00", "rma", "Shipped", 3), ("08-06 00", "rma", "Shipped", 4), ("08-02 10", "repair", "In Repair", 3), ("08-02 10", "repair", "Repair Close", 4),
        ("09-01 00", "finding", "x", 4), ("09-01 00", "finding", "y", None),
    ])


def test_status_by_unit_key(spark):
    t = PreparedTables(small.delivery(spark))
    got = {r.step_id: r.Current_Repair_Status for r in status.status_by_natural_key(t.process, t.units, t.repair_status).collect()}
    # Steps 7 and 8 belong to no repair-site unit; step 6 has no RMA number, as has unit 4.
    assert got == {1: "In Repair", 2: "In Repair", 3: "In Repair", 4: "Repair Close", 5: "Repair Close", 6: "Repair Close", 7: None, 8: None, 9: "Repair Close"}


def test_serials_one_slip_apart(spark):
    random.seed(4)
    texts = sorted({"".join(random.choices("ab1é", k=random.randrange(6))) for _ in range(150)})

    def near(a, b):
        one = {a[:i] + c + a[i + k :] for i in range(len(a) + 1) for k in (0, 1) for c in ["", *"ab1é"]}
        return a != b and b in one | {a[:i] + a[i + 1 : i + 2] + a[i : i + 1] + a[i + 2 :] for i in range(len(a))}

    cut = len(texts) // 2
    random.shuffle(texts)
    unknown, known = texts[:cut], texts[cut:]
    step_text = "\n".join([STEP_HEAD, *(f"{i},{s}.0,RMA{i}-x,1,1,,,," for i, s in enumerate(unknown) if s)])
    portal = spark.createDataFrame([(i, s) for i, s in enumerate(known)], "id long, serial_number string")
    units = spark.createDataFrame([(i, i, None, i, None) for i in range(cut)], "id long, rma_number long, FA_location string, Serial_detail_id long, created_from string")
    table = typed_extract(small.text_frame(spark, step_text), EXTRACTS["process_steps"])
    got = links.suggest_serial_corrections(Extracts(process_steps=table, serialship=portal, rma_dim=units)).collect()
    assert sorted(map(tuple, got)) == sorted((a, b, 1, i == k) for i, a in enumerate(unknown) for k, b in enumerate(known) if a and near(a, b))


def test_overlaps_equal_a_brute_force_search(spark):
    random.seed(5)
    rows = []
    for i in range(300):
        begin = random.randrange(0, 200)
        rows.append((i, random.choice(["1", "1.0", "2", None]), begin, begin + random.randrange(-2, 30)))
    table = spark.createDataFrame(rows + rows[:40], "step_id long, serial_no string, b int, e int").select(
        "step_id", "serial_no", F.lit("x").alias("operation"),
        *(F.expr(f"timestamp_ntz'2025-01-01' + make_dt_interval(0, {c})").alias(n) for c, n in (("b", "datetime_checkin"), ("e", "datetime_checkout"))),
    )
    sound = [(i, s[0], b, e) for i, s, b, e in rows if s and b < e]
    expected = {i: sum(t == s and c < e and b < f and j != i for j, t, c, f in sound) for i, s, b, e in sound}
    assert {r.step_id: r.n_overlaps for r in steps.overlapping_steps(table).collect()} == {i: n for i, n in expected.items() if n}


def test_swapped_deliveries(spark):
    schema = "a long, b string, c double"
    old = spark.createDataFrame([(1, "x", None), (2, "y", 1.0), (3, None, 1.0), (3, None, 1.0), (None, "n", 1.0)], schema)
    new = spark.createDataFrame([(1, "x", None), (3, "", None), (4, None, None), (None, "n", 1.0)], schema)
    read = lambda df: {r.a: (r.change, r.changed_columns) for r in df.collect()}
    assert read(steps.compare_deliveries(old, new, ["a"])) == {2: ("gone", []), 3: ("changed", ["b", "c"]), 4: ("added", [])}
    assert read(steps.compare_deliveries(new, old, ["a"], ["c"])) == {2: ("added", []), 3: ("changed", ["c"]), 4: ("gone", [])}


@pytest.mark.parametrize("line,fault", [
    ("1,7,,1.5,1,,,NA,", "not an integral"), ("1,7,,1,1,,,2025-04-03 10:00:00,", "unparsable timestamp"), ("1,7,,1,x,,,,", "not an integral"), ("1,7,,1,1,,,03/04/2025 02:30:00,\"\"", None),
])
def test_declared_formats(spark, scratch, line, fault):
    with open(f"{scratch}/process_steps.csv", "w") as file:
        file.write(f"{STEP_HEAD}\n{line}\n")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        table = load_extracts(spark, scratch, "csv", timestamp_formats=("dd/MM/yyyy HH:mm:ss",), na_tokens=EXPORT_NA_TOKENS).process_steps
        if fault:
            with pytest.raises(Exception, match=fault):
                table.collect()
        else:
            (row,) = table.collect()
            assert (str(row.datetime_checkin), row.datetime_checkout) == ("2025-04-03 02:30:00", None)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
