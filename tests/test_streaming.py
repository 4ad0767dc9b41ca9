"""Streams give the batch answer, survive restarts and count late rows in their own month."""

from decimal import Decimal

from builders import staging, table
from ledgerloom.plans import finance
from ledgerloom.streaming import jobs as streams

EVENTS = [
    {"recordid": "TH1", "consultantid": "C1", "titleid": "T1", "start_date": "2024-01-01", "event_type": "Hire", "salary": 104000},
    {"recordid": "TH2", "consultantid": "C1", "titleid": "T1", "start_date": "2024-03-15", "event_type": "Raise", "salary": 124800},
]
DELIVERABLES = [{"deliverableid": "D1", "projectid": "P1"}, {"deliverableid": "D2", "projectid": "P2"}]


def _entry(rid, date, hours, deliverable="D1", consultant="C1"):
    return {"recordid": rid, "consultantid": consultant, "deliverableid": deliverable, "date": date, "hours": hours}


# Three arrivals; the last holds a row dated months earlier, a repeated row and a bad date.
ARRIVALS = [
    [_entry("CD1", "2024-03-10", 8), _entry("CD2", "2024-03-20", 8)],
    [_entry("CD3", "2024-04-02", 4, "D2"), _entry("CD4", "n/a", 3)],
    [_entry("CD5", "2024-01-05", 2), _entry("CD5", "2024-01-05", 2), _entry("CD6", "2024-04-03", None, consultant=None),
     _entry("CD7", "2024/04/03", 5)],
]


def _write_source(spark, root, arrivals):
    table(spark, "deliverable", DELIVERABLES).write.mode("overwrite").parquet(f"{root}/deliverable.parquet")
    table(spark, "consultanttitlehistory", EVENTS).write.mode("overwrite").parquet(f"{root}/consultanttitlehistory.parquet")
    for i, rows in enumerate(arrivals):
        table(spark, "consultantdeliverable", rows).coalesce(1).write.mode("append").parquet(
            f"{root}/consultantdeliverable.parquet")


def _batch_labor(spark, arrivals):
    rows = [r for batch in arrivals for r in batch]
    st = staging(spark, consultantdeliverable=rows, deliverable=DELIVERABLES, consultanttitlehistory=EVENTS)
    return sorted(map(tuple, finance.int_project_monthly_labor(st).collect()))


def test_labor_stream_restarts_and_matches_batch(spark, scratch):
    src, state = f"{scratch}/src", f"{scratch}/state"
    _write_source(spark, src, ARRIVALS[:2])
    first = streams.stream_project_monthly_labor(spark, src, state, max_files_per_trigger=1)
    assert sorted(map(tuple, first.collect())) == _batch_labor(spark, ARRIVALS[:2])
    _write_source(spark, src, ARRIVALS[2:])
    again = streams.stream_project_monthly_labor(spark, src, state, max_files_per_trigger=1)
    expected = _batch_labor(spark, ARRIVALS)
    assert sorted(map(tuple, again.collect())) == expected
    january = [r for r in expected if r[1] == 202401]
    assert january and january[0][3] == Decimal("4.00")
    unchanged = streams.stream_project_monthly_labor(spark, src, state, max_files_per_trigger=1)
    assert sorted(map(tuple, unchanged.collect())) == expected


def test_quarantine_stream_routes_every_row_once(spark, scratch):
    src, state = f"{scratch}/src", f"{scratch}/state"
    _write_source(spark, src, ARRIVALS[:1])
    streams.stream_time_entry_quarantine(spark, src, state, max_files_per_trigger=1)
    _write_source(spark, src, ARRIVALS[1:])
    quarantine = streams.stream_time_entry_quarantine(spark, src, state, max_files_per_trigger=1)
    assert sorted((r.record_id, r.raw_date) for r in quarantine.collect()) == [("CD4", "n/a"), ("CD7", "2024/04/03")]
    staged = streams.staged_entries(spark, state)
    assert sorted(r.record_id for r in staged.collect()) == ["CD1", "CD2", "CD3", "CD5", "CD5", "CD6"]


def test_sums_are_compacted_and_a_stopped_write_counts_once(spark, scratch, monkeypatch):
    src, state = f"{scratch}/src", f"{scratch}/state"
    _write_source(spark, src, ARRIVALS[:2])
    monkeypatch.setattr(streams, "COMPACT_AFTER", 2)
    streams.stream_project_monthly_labor(spark, src, state, max_files_per_trigger=1)
    folders = streams.list_dirs(spark, f"{state}/sums/compacted")
    assert [f.split(".")[0] for f in folders] == ["1"]
    # What a failed attempt at the next batch leaves behind: rows without a commit marker.
    left = f"{state}/sums/batch_id=2/attempt=0"
    spark.read.parquet(f"{state}/sums/batch_id=0").drop("attempt").write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(left)
    _write_source(spark, src, ARRIVALS[2:])
    found = streams.stream_project_monthly_labor(spark, src, state, max_files_per_trigger=1)
    assert sorted(map(tuple, found.collect())) == _batch_labor(spark, ARRIVALS)
    assert streams.list_dirs(spark, f"{state}/sums/compacted") == folders
    assert len(streams.list_dirs(spark, f"{state}/sums/batch_id=2")) == 2
