import datetime as dt
import os
from collections import Counter

from pyspark.sql import Window
from pyspark.sql import functions as F

from sheetlake.layout import LANDED_FILES_SCHEMA, LEDGER_SCHEMA
from sheetlake.operators.curate import CURATED_COLUMNS, curate_attribution
from sheetlake.streaming import listings as SL
from sheetlake.streaming import sheets as SS
from tests.sheets import frame, golden_rows
from tests.workbooks import sheet_xml, xlsx, zip_of


def _run(q):
    q.awaitTermination()
    assert q.exception() is None


def _bag(rows, cols):
    return Counter(tuple(r[c] for c in cols) for r in rows)


def test_sheet_stream_equals_batch_across_restart(spark, tmp_path):
    sheets = [frame(spark, golden_rows(), path=f"d.zip!/Active_Attribution/P{i}.xlsx", sheet_index=i % 2) for i in range(4)]
    rows = sheets[0]
    for s in sheets[1:]:
        rows = rows.unionByName(s)
    rows = rows.unionByName(sheets[0])  # a copied workbook: its rows arrive twice
    rows = rows.withColumn("rows_in_sheet", F.count(F.lit(1)).over(Window.partitionBy("source_path", "sheet_index")))
    parts = rows.randomSplit([1.0, 1.0, 1.0], seed=3)
    src, staging, out, ckpt = (str(tmp_path / p) for p in ("src", "staging", "out", "ckpt"))
    for p in parts[:2]:
        p.write.mode("append").parquet(src)
    _run(SS.start_sheet_stream(spark, src, staging, out, ckpt))
    parts[2].write.mode("append").parquet(src)
    _run(SS.start_sheet_stream(spark, src, staging, out, ckpt))
    got = SS.read_curated_stream_output(spark, out).collect()
    want = curate_attribution(rows.drop("rows_in_sheet")).collect()
    cols = ["source_path", "sheet_index", "row_num", "Unique_id", "Active_weight"]
    assert len(want) == 20
    assert _bag(got, cols) == _bag(want, cols)


def test_sheet_waits_for_its_last_row_and_a_batch_can_run_again(spark, tmp_path):
    rows = frame(spark, golden_rows(), path="d.zip!/Active_Attribution/P.xlsx").withColumn("rows_in_sheet", F.lit(len(golden_rows())).cast("long"))
    first, last = rows.where("row_num % 2 = 0"), rows.where("row_num % 2 = 1")
    staging, out = str(tmp_path / "staging"), str(tmp_path / "out")
    SS.curate_batch(first, 0, staging, out)
    assert SS.read_curated_stream_output(spark, out).count() == 0
    for _ in range(2):  # the second run stands for a batch that is replayed after a failure
        SS.curate_batch(last, 1, staging, out)
    SS.curate_batch(rows.limit(0), 2, staging, out)
    cols = ["row_num", "Unique_id", "Active_weight"]
    want = _bag(curate_attribution(rows.drop("rows_in_sheet")).collect(), cols)
    assert want and _bag(SS.read_curated_stream_output(spark, out).collect(), cols) == want


def test_row_count_may_come_in_a_closing_record(spark, tmp_path):
    rows = frame(spark, golden_rows(), path="d.zip!/Active_Attribution/P.xlsx")
    closing = rows.groupBy(*SS.SHEET_KEY).agg(F.count("row_num").alias("rows_in_sheet"))
    records = rows.unionByName(closing, allowMissingColumns=True).select(*SS.SHEET_STREAM_SCHEMA.names)
    odd, even, last = (records.where(c) for c in ("row_num % 2 = 1", "row_num % 2 = 0", "row_num IS NULL"))
    cols = ["row_num", "Unique_id", "Active_weight"]
    want = _bag(curate_attribution(rows).collect(), cols)
    assert want
    for name, batches in {"closed_last": (odd, even, last), "closed_first": (last, odd, even)}.items():
        staging, out = str(tmp_path / name / "staging"), str(tmp_path / name / "out")
        for i, batch in enumerate(batches):
            SS.curate_batch(batch, i, staging, out)
            assert (SS.read_curated_stream_output(spark, out).count() > 0) == (i == 2)
        assert _bag(SS.read_curated_stream_output(spark, out).collect(), cols) == want


def test_rows_of_finished_sheets_are_joined_once(spark, tmp_path, monkeypatch):
    plans = []

    def curate(*args, **options):
        curated = curate_attribution(*args, **options)
        plans.append(curated._jdf.queryExecution().optimizedPlan().toString())
        return curated

    monkeypatch.setattr(SS, "curate_attribution", curate)
    rows = frame(spark, golden_rows()).withColumn("rows_in_sheet", F.lit(len(golden_rows())).cast("long"))
    SS.curate_batch(rows, 0, str(tmp_path / "staging"), str(tmp_path / "out"))
    assert [plan.count("Join ") for plan in plans] == [1]


def test_sheet_sent_again_is_curated_from_its_new_rows(spark, tmp_path):
    first, other = (
        frame(spark, golden_rows(), path=p).withColumn("rows_in_sheet", F.lit(len(golden_rows())).cast("long")) for p in ("a.xlsx", "b.xlsx")
    )
    staging, out = str(tmp_path / "staging"), str(tmp_path / "out")
    SS.curate_batch(first.unionByName(other.where("row_num % 2 = 0")), 0, staging, out)
    SS.curate_batch(first.unionByName(other.where("row_num % 2 = 1")), 1, staging, out)
    want = curate_attribution(first.drop("rows_in_sheet")).count()
    counts = {(r.source_path, r.batch_id): r["count"] for r in SS.read_curated_stream_output(spark, out).groupBy("source_path", "batch_id").count().collect()}
    assert want and counts == {("a.xlsx", 0): want, ("a.xlsx", 1): want, ("b.xlsx", 1): want}


def test_ledger_stream_writes_only_changed_paths(spark, tmp_path):
    t = dt.datetime(2021, 1, 1)
    src, out, ckpt = (str(tmp_path / p) for p in ("src", "out", "ckpt"))
    land = lambda *entries: spark.createDataFrame(entries, LEDGER_SCHEMA).write.mode("append").parquet(src)
    land(("a.zip", "x/a.zip", 5, t), ("b.zip", "x/b.zip", 5, t))
    _run(SL.start_ledger_dedup(spark, src, out, ckpt))
    land(("b.zip", "x/b.zip", 2, t - dt.timedelta(days=1)))
    _run(SL.start_ledger_dedup(spark, src, out, ckpt))
    changed = spark.read.parquet(out).where("stream_batch = 1").collect()
    assert [(r.path, r.batch_id) for r in changed] == [("x/b.zip", 2)]
    assert {r.path: r.batch_id for r in SL.current_entries(spark, out, "path").collect()} == {"x/a.zip": 5, "x/b.zip": 2}


def test_ledger_stream_keeps_earliest_record(spark, tmp_path):
    t = dt.datetime(2021, 1, 1)
    entries = [
        ("a.zip", "x/a.zip", 5, t + dt.timedelta(days=2)),
        ("a.zip", "x/a.zip", 3, t + dt.timedelta(days=1)),
        ("a.zip", "x/a.zip", 3, t + dt.timedelta(days=1)),
        ("b.zip", "x/b.zip", 9, t),
        ("b.zip", "x/b.zip", 7, t),
    ]
    src, out, ckpt = (str(tmp_path / p) for p in ("src", "out", "ckpt"))
    for e in reversed(entries):
        spark.createDataFrame([e], LEDGER_SCHEMA).write.mode("append").parquet(src)
    _run(SL.start_ledger_dedup(spark, src, out, ckpt))
    got = {r.path: (r.batch_id, r.recorded_at) for r in SL.current_entries(spark, out, "path").collect()}
    assert got == {"x/a.zip": (3, t + dt.timedelta(days=1)), "x/b.zip": (7, t)}


def test_landing_watch_stream_matches_batch(spark, tmp_path):
    t = dt.datetime(2021, 2, 1)
    rows = [
        ("landing/c/b01/Input/30_01_2021.zip", "Input", "30_01_2021.zip", 1, t, t),
        ("landing/c/b01/Input/30_01_2021.zip", "Input", "30_01_2021.zip", 1, t, t),
        ("landing/c/b01/Input/corrections/30_01_2021.zip", "Input/corrections", "30_01_2021.zip", 1, t + dt.timedelta(days=3), t),
        ("landing/c/b01/Archive/output/30_01_2021.zip", "Archive/output", "30_01_2021.zip", 1, t, t),
        ("landing/c/b02/Input/9_2021.zip", "Input", "9_2021.zip", 1, t, t),
    ]
    src, out, ckpt = (str(tmp_path / p) for p in ("src", "out", "ckpt"))
    for r in rows[2:] + rows[:2]:
        spark.createDataFrame([r], LANDED_FILES_SCHEMA).write.mode("append").parquet(src)
    _run(SL.start_landing_watch(spark, src, out, ckpt))
    got = [tuple(r) for r in SL.current_entries(spark, out, "channel", "name").collect()]
    assert got == [("landing/c/b01", "30_01_2021.zip", t, "landing/c/b01/Input/corrections/30_01_2021.zip", 2)]


def _delivery(code: str, fund: str) -> bytes:
    rows = golden_rows()
    rows[4] = [None, "Sample layout", fund, code, "30-JUN-2021"]
    wb = xlsx([("ESG Active-CO2 Emissions ", sheet_xml(rows))])
    return zip_of({"Active_Attribution/P.xlsx": wb, "Other/notes.xlsx": b"n"})


def _land(root, rel, data, when):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(data)
    ts = when.replace(tzinfo=dt.timezone.utc).timestamp()
    os.utime(path, (ts, ts))
