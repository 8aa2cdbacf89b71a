"""Round trips for sources and sinks, in a fresh folder per test."""

from __future__ import annotations

import datetime as dt
import csv
import glob
import io
import os
import zipfile

import pytest
from pyspark.sql import functions as F

import builders as B
from closebook import jobs, schemas
from closebook.plans import close, filing, landing
from closebook.sinks import files
from closebook.sinks.registry_store import RegistryStore
from closebook.sinks.treaty_store import TreatyStore
from closebook.sources.tables import read_table
from closebook.sources import jdbc
from closebook.sources.tables import MissingColumnsError, Tables, conform
from closebook.streaming import ledger_stream, registry_stream


@pytest.fixture()
def workdir(tmp_path):
    return str(tmp_path)


def test_missing_required_column_is_rejected(spark):
    df = spark.createDataFrame([("x",)], "co_cue string")
    with pytest.raises(MissingColumnsError):
        conform(df, schemas.LEDGER_ENTRIES, schemas.REQUIRED["ledger_entries"], "ledger_entries")


def test_filing_files_one_per_sheet_in_order_and_rerun_replaces(spark, workdir):
    rows = B.sheet(spark, [("220101", "1000", "500", "200"), ("330101", "0", "200", "0")], "E1").unionByName(
        B.sheet(spark, [("550101", "0", "0", "500")], "E/2", dt.date(2026, 2, 28))
    )
    keys = B.keys(spark, ["330101", "220101", "550101"])
    out = os.path.join(workdir, "filings")
    written = files.write_filings(filing.regulatory_filing_run(rows, keys), out)
    assert len(written) == 2
    e1 = glob.glob(os.path.join(out, "entidad=E1", "D31012026.csv"))
    assert len(e1) == 1
    assert open(e1[0]).read().splitlines() == [
        "330101;31-01-2026;0.00;200.00;0.00",
        "220101;31-01-2026;1000.00;500.00;200.00",
        "44090403;31-01-2026;0.00;200.00;0.00",
        "559502;31-01-2026;0.00;0.00;200.00",
    ]
    rerun = B.sheet(spark, [("220101", "5", "0", "0")], "E1")
    files.write_filings(filing.regulatory_filing_run(rerun, keys), out)
    assert open(e1[0]).read().splitlines()[0] == "220101;31-01-2026;5.00;0.00;0.00"
    assert len(glob.glob(os.path.join(out, "*", "*.csv"))) == 2 == len(os.listdir(out))


def test_period_report_rerun_replaces_only_its_period(spark, sf0001, workdir):
    out = os.path.join(workdir, "close")
    jan = jobs.month_end_premium_close(spark, sf0001)
    files.write_period_report(jan, out, "2026-01-01", "2026-01-31")
    feb = jobs.month_end_premium_close(spark, sf0001, "2026-02-01", "2026-02-28")
    files.write_period_report(feb, out, "2026-02-01", "2026-02-28")
    files.write_period_report(jan, out, "2026-01-01", "2026-01-31")
    stored = spark.read.parquet(out)
    assert stored.where(F.col("period") == "2026-01-01_2026-01-31").count() == jan.count()
    assert stored.where(F.col("period") == "2026-02-01_2026-02-28").count() == feb.count()


def test_landing_partitions_and_quarantine(spark, sf0001, workdir):
    landed = jobs.receipts_landing(spark, sf0001)
    files.land_receipts(landed, os.path.join(workdir, "receipts"), os.path.join(workdir, "quarantine"), "2026-01-01", "2026-01-31")
    good = spark.read.parquet(os.path.join(workdir, "receipts"))
    bad_path = os.path.join(workdir, "quarantine")
    bad = spark.read.parquet(bad_path) if os.path.exists(bad_path) else None
    n_bad = bad.count() if bad is not None else 0
    assert good.count() + n_bad == landed.count()
    if bad is not None:
        assert bad.where(F.col("reason").isNull()).count() == 0


def test_extract_file_has_header_na_and_quotes(spark, sf0001, workdir):
    target = files.write_extract(jobs.ledger_detail_export(spark, sf0001), workdir, dt.date(2026, 2, 3))
    assert target.endswith("datos-extraidos-2026-02-03.csv")
    text = "".join(open(p).read() for p in sorted(glob.glob(os.path.join(target, "part-*"))))
    lines = text.splitlines()
    assert lines[0] == "co_cue;des_cue;receipt_no;fec_emis;descri;monto_d;monto_h;saldo"
    assert any(";NA;" in line for line in lines[1:])
    first = lines[1].split(";")
    assert first[0].startswith('"') and first[3].count(":") == 2 and not first[5].startswith('"')


def _shared_string_workbook() -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
                   'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"><sheets>'
                   '<sheet name="S" sheetId="1" r:id="rId7"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId7" Target="worksheets/hoja.xml" Type="x"/></Relationships>')
        z.writestr("xl/sharedStrings.xml", '<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
                   '<si><t>Codigo</t></si><si><t>Saldo_inicial</t></si><si><t>220101</t></si></sst>')
        z.writestr("xl/worksheets/hoja.xml", '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>'
                   '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c></row>'
                   '<row r="2"><c r="A2" t="s"><v>2</v></c><c r="B2"><v>-12.5</v></c></row>'
                   '<row r="4"><c r="B4" t="str"><v>#N/A</v></c></row>'
                   '</sheetData></worksheet>')
    return buf.getvalue()


def _upload(folder: str, entity: str, text: str) -> None:
    with open(os.path.join(folder, f"balance_{entity}_20260131.csv"), "w", encoding="utf-8") as fh:
        fh.write(text)


def test_jobs_read_their_tables_from_a_database(spark, sf0001):
    # An in-memory database inside this JVM; no server or port is opened.
    url, props = "jdbc:derby:memory:inputs;create=true", {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    stored = Tables(spark, sf0001)
    for name in ("policy_receipts", "business_lines", "receipt_covers", "line_mapping", "ledger_entries", "ledger_accounts"):
        getattr(stored, name).write.jdbc(url, name, "overwrite", props)
    remote = jdbc.DatabaseTables(spark, url, props, n=3)
    assert remote.policy_receipts.rdd.getNumPartitions() == 3 and remote.policy_receipts.count() == stored.policy_receipts.count()
    rows = lambda df: sorted(map(tuple, df.collect()), key=str)
    assert rows(jobs.month_end_premium_close(spark, remote)) == rows(jobs.month_end_premium_close(spark, sf0001))
    plan = jobs.receipt_detail(spark, remote)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(fcobro,2026-01-01" in plan


def test_registry_store_versions_and_restart(spark, sf0001, workdir):
    t = Tables(spark, sf0001)
    store = RegistryStore(spark, os.path.join(workdir, "registry"))
    assert store.create_if_missing() == 0
    v1 = store.apply(t.document_uploads, t.document_changes)
    reg1, att1, hwm1 = store.read()
    assert v1 == 1 and reg1.count() == t.document_uploads.count()
    assert reg1.select("id").distinct().count() == reg1.count() and hwm1 == reg1.agg(F.max("id")).first()[0]
    # An interrupted run leaves an uncommitted attempt, which readers ignore.
    os.makedirs(os.path.join(workdir, "registry", "version=2", "attempt=stopped", "registry"))
    assert store.committed_versions() == [0, 1]
    # Running the same batch again registers nothing twice.
    store.apply(t.document_uploads, t.document_changes)
    reg2, att2, hwm2 = store.read()
    assert reg2.count() == reg1.count() and hwm2 == hwm1
    assert sorted(r["id"] for r in reg2.collect()) == sorted(r["id"] for r in reg1.collect())


def test_registry_store_seeded_from_existing_registry(spark, sf0001, workdir):
    from closebook.plans import registry as reg

    t = Tables(spark, sf0001)
    store = RegistryStore(spark, os.path.join(workdir, "registry"))
    store.apply(t.document_uploads, t.document_changes, initial=t.product_documents)
    current, attachments, hwm = store.read()
    expected = reg.next_snapshot(t.product_documents, t.document_uploads, t.document_changes)
    assert sorted(map(tuple, current.collect())) == sorted(map(tuple, expected.collect()))
    assert hwm == max(r["id"] for r in current.collect())
    # Deleted documents lose their stored files; new uploads gain theirs.
    assert attachments.count() == t.document_uploads.count()


def _split_by_month(spark, df, column, out):
    df.withColumn("_m", F.date_format(column, "yyyyMM")).repartition("_m").write.partitionBy("_m").parquet(out + "_staged")
    for i, part in enumerate(sorted(glob.glob(os.path.join(out + "_staged", "_m=*")))):
        spark.read.parquet(part).coalesce(1).write.parquet(os.path.join(out, f"batch{i:03d}"))
    return sorted(glob.glob(os.path.join(out, "batch*", "*.parquet")))


def test_ledger_stream_late_lines_and_restart(spark, sf0001, workdir):
    t = Tables(spark, sf0001)
    files_ = _split_by_month(spark, t.ledger_entries, "fec_reg", os.path.join(workdir, "ledger"))
    src = os.path.join(workdir, "incoming")
    os.makedirs(src)
    half = len(files_) // 2
    for i, f in enumerate(files_[:half]):
        os.link(f, os.path.join(src, f"part{i:03d}.parquet"))
    ckpt, out = os.path.join(workdir, "ckpt"), os.path.join(workdir, "out")
    ledger_stream.start_ledger_premium_stream(spark, src, t.ledger_accounts, t.line_mapping, ckpt, out).awaitTermination()
    for i, f in enumerate(files_[half:], start=half):
        os.link(f, os.path.join(src, f"part{i:03d}.parquet"))
    # A restart from the same checkpoint reads only the new files.
    ledger_stream.start_ledger_premium_stream(spark, src, t.ledger_accounts, t.line_mapping, ckpt, out).awaitTermination()
    final = ledger_stream.latest_batch(spark, out)
    expected = close.accounting_premiums_by_line(t.ledger_entries, t.ledger_accounts, t.line_mapping, "2000-01-01", "2100-01-01")
    by_line = final.groupBy("standard_line").agg(F.sum("premium").alias("p"), F.sum("commission").alias("c"))
    assert sorted(map(tuple, by_line.collect())) == sorted(map(tuple, expected.collect()))


def test_registry_stream_does_not_depend_on_batches(spark, sf0001, workdir):
    t = Tables(spark, sf0001)
    src = os.path.join(workdir, "changes")
    t.document_changes.repartition(5, "seq").write.parquet(src)
    out = os.path.join(workdir, "out")
    registry_stream.start_registry_refresh(
        spark, t.product_documents, src, os.path.join(workdir, "ckpt"), out, files_per_trigger=2
    ).awaitTermination()
    got = ledger_stream.latest_batch(spark, out)
    from closebook.plans import registry as reg

    expected = reg.apply_changes(t.product_documents, t.document_changes)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_registry_stream_goes_on_after_a_restart_without_a_state_store(spark, workdir):
    # Documents and changes are made up for the test.
    registry = spark.createDataFrame([(i, "Cargado") for i in (1, 2, 3)], "id long, Estado string")
    registry = registry.select(*[F.col(c) if c in registry.columns else F.lit(None).cast("string").alias(c) for c in schemas.REGISTRY_COLUMNS])
    src, ckpt, out = (os.path.join(workdir, name) for name in ("changes", "ckpt", "out"))
    day = dt.datetime(2026, 1, 1)
    deliveries = [
        [(2, 1, "estado", "Aprobado", day + dt.timedelta(days=2)), (3, 2, "borrar", None, day)],
        [(1, 1, "estado", "Revisado", day), (4, 2, "estado", "Aprobado", day), (5, 3, "estado", "Revisado", day)],  # late, and after a deletion
    ]
    for rows in deliveries:
        spark.createDataFrame(rows, schemas.DOCUMENT_CHANGES).coalesce(1).write.mode("append").parquet(src)
        registry_stream.start_registry_refresh(spark, registry, src, ckpt, out).awaitTermination()
    assert {r.id: r.Estado for r in ledger_stream.latest_batch(spark, out).collect()} == {1: "Aprobado", 3: "Revisado"}
    assert not os.path.exists(os.path.join(ckpt, "state"))


def test_jdbc_reads_in_slices_with_pushdown(spark, sf0001):
    # An in-memory database inside this JVM; no server or port is opened.
    url = "jdbc:derby:memory:closebook;create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    ledger = Tables(spark, sf0001).ledger_entries.withColumn("line_id", F.monotonically_increasing_id())
    (
        ledger.select("line_id", "co_cue", "fec_emis", "monto_d", "monto_h")
        .write.option("createTableColumnTypes", "co_cue VARCHAR(32)")
        .jdbc(url, "JOURNAL_LINES", "overwrite", props)
    )
    df = jdbc.read_jdbc(
        spark, url, "JOURNAL_LINES", props, "LINE_ID", 0, ledger.count(), 4,
        columns=["CO_CUE", "MONTO_D"], where=F.col("CO_CUE") == "4101010001",
    )
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "EqualTo(co_cue,4101010001)" in plan and "ReadSchema: struct<co_cue:string,monto_d" in plan
    assert df.rdd.getNumPartitions() == 4
    assert df.count() == ledger.where(F.col("co_cue") == "4101010001").count()


def test_month_end_close_run_stores_every_report(spark, sf0001, workdir):
    from closebook.plans.close_run import run_month_end_close

    paths = run_month_end_close(spark, sf0001, os.path.join(workdir, "close"))
    stored = spark.read.parquet(paths["premium_close"]).drop("period")
    assert sorted(map(tuple, stored.collect()), key=str) == sorted(map(tuple, jobs.month_end_premium_close(spark, sf0001).collect()), key=str)
    bordereau = spark.read.parquet(paths["reinsurance_bordereau"]).drop("period")
    assert sorted(map(tuple, bordereau.collect()), key=str) == sorted(map(tuple, jobs.reinsurance_bordereau(spark, sf0001).collect()), key=str)
    reserve = spark.read.parquet(paths["unearned_premium_by_line"]).drop("period")
    assert sorted(map(tuple, reserve.collect()), key=str) == sorted(map(tuple, jobs.unearned_premium_by_line(spark, sf0001).collect()), key=str)
    assert glob.glob(os.path.join(paths["filings"], "entidad=*", "D*.csv"))
    # A second run of the same period replaces its rows instead of adding to them.
    n_rows = stored.count()
    run_month_end_close(spark, sf0001, os.path.join(workdir, "close"), with_filings=False)
    assert spark.read.parquet(paths["premium_close"]).count() == n_rows


def test_quarantine_lists_unreadable_cells_with_sheet_and_row(spark):
    # Cells made up for the test: a grouped amount, a spreadsheet error and a blank opening.
    rows = B.sheet(spark, [("220101", "1.234,50", "1", "2"), ("220102", "", "#N/A", "0"), ("220103", "5", "6", "7")])
    got = sorted((r["row_no"], r["cell"], r["reason"]) for r in filing.trial_balance_quarantine(rows).collect())
    assert got == [(1, "Saldo_inicial", "unreadable"), (2, "Debe", "unreadable"), (2, "Saldo_inicial", "blank")]


def test_monthly_history_rerun_replaces_only_its_month(spark, sf0001, workdir):
    out = os.path.join(workdir, "history")
    history = jobs.premium_close_by_month(spark, sf0001)
    files.write_monthly_history(history, out)
    january = history.where(F.col("month") == dt.date(2026, 1, 1))
    files.write_monthly_history(january.where(F.col("is_total")), out)
    stored = spark.read.parquet(out)
    assert stored.where(F.col("month") == dt.date(2026, 1, 1)).count() == 1
    assert stored.where(F.col("month") != dt.date(2026, 1, 1)).count() == history.where(F.col("month") != dt.date(2026, 1, 1)).count()


def test_ledger_landing_partitions_by_posting_day(spark, sf0001, workdir):
    landed = jobs.ledger_landing(spark, sf0001)
    out = os.path.join(workdir, "ledger")
    files.land_ledger(landed, out, "2026-01-01", "2026-01-31")
    days = {os.path.basename(p) for p in glob.glob(os.path.join(out, "posting_date=*"))}
    assert days == {f"posting_date={r['posting_date']}" for r in landed.select("posting_date").distinct().collect()}
    assert spark.read.parquet(out).count() == landed.count()


def test_deleting_a_document_removes_its_stored_file(spark):
    from closebook.plans import registry as reg

    # Registry rows, files and changes made up for the test.
    registry = spark.createDataFrame(
        [(1, "a", None, None, None, None, None, None, None, None, None, "100_a.pdf", "Cargado"),
         (2, "b", None, None, None, None, None, None, None, None, None, "200_b.pdf", "Aprobado")],
        schemas.PRODUCT_DOCUMENTS,
    )
    files_ = spark.createDataFrame(
        [(10, "a.pdf", "100_a.pdf", 3, "x", False, b"abc"), (20, "b.pdf", "200_b.pdf", 0, "y", True, b"")],
        "upload_id long, file_name string, stored_name string, n_bytes long, sha256 string, empty boolean, content binary",
    )
    changes = spark.createDataFrame(
        [(1, 2, "borrar", None, dt.datetime(2026, 1, 5)), (2, 9, "borrar", None, dt.datetime(2026, 1, 6))],
        schemas.DOCUMENT_CHANGES,
    )
    kept = reg.remove_attachments(files_, registry, changes)
    assert [r["stored_name"] for r in kept.collect()] == ["100_a.pdf"]
    assert [r["id"] for r in reg.registry_delete(registry, changes).collect()] == [1]


def test_command_line_runs_a_job_and_the_close(spark, sf0001, workdir, capsys):
    from closebook.__main__ import main

    out = os.path.join(workdir, "report")
    main(["month_end_premium_close", sf0001, "--f1", "2026-01-01", "--f2", "2026-01-31", "--out", out])
    assert spark.read.parquet(out).count() == jobs.month_end_premium_close(spark, sf0001).count()
    main(["close_run", sf0001, "--out", os.path.join(workdir, "close")])
    printed = capsys.readouterr().out
    assert "premium_close\t" in printed and "filings\t" in printed


def test_extract_keeps_separators_quotes_and_line_breaks(spark, workdir):
    # Texts made up for the test.
    texts = ["a;b", 'say "x"', "two\nlines", None]
    target = files.write_extract(spark.createDataFrame([(t, 1) for t in texts], "descri string, n int"), workdir)
    text = "".join(open(p).read() for p in sorted(glob.glob(os.path.join(target, "part-*"))))
    assert "\0" not in text and text.count("descri;n") == 1
    assert sorted(r for r in csv.reader(text.splitlines(keepends=True), delimiter=";")) == sorted([["descri", "n"], *([t or "NA", "1"] for t in texts)])


def test_files_added_inside_a_partition_are_seen(spark, workdir):
    path = os.path.join(workdir, "business_lines.parquet")
    rows = lambda n: spark.createDataFrame([(n, f"line {n}", 1)], "cramo int, xdescripcion_l string, part int")
    rows(1).write.partitionBy("part").parquet(path)
    assert read_table(spark, workdir, "business_lines").count() == 1
    rows(2).write.mode("append").partitionBy("part").parquet(path)
    assert read_table(spark, workdir, "business_lines").count() == 2


def test_landing_replaces_exactly_its_period(spark, workdir):
    # Receipts made up for the test; B arrives without a premium and is corrected later.
    def land(rows, f1, f2):
        landed = landing.receipts_landing(B.receipts(spark, rows), f1, f2)
        files.land_receipts(landed, os.path.join(workdir, "good"), os.path.join(workdir, "bad"), f1, f2)
        return tuple(sorted(r["cnrecibo"] for r in spark.read.parquet(os.path.join(workdir, d)).collect()) for d in ("good", "bad"))

    term = {"fdesde": "2026-01-01", "fhasta": "2026-02-01"}
    a = {"cnrecibo": "A", "fcobro": "2026-01-03", "gross": 1, **term}
    b = {"cnrecibo": "B", "fcobro": "2026-01-15 23:00:00", "gross": None, **term}
    c = {"cnrecibo": "C", "fcobro": "2026-01-16", "gross": 3, **term}
    assert land([a, b, c], "2026-01-01", "2026-01-15") == (["A"], ["B"])
    assert land([a, b, c], "2026-01-16", "2026-01-31") == (["A", "C"], ["B"])
    assert land([a, {**b, "gross": 2}, c], "2026-01-01", "2026-01-15") == (["A", "B", "C"], [])


def test_ledger_day_without_lines_is_emptied(spark, workdir):
    # Journal lines made up for the test.
    accounts, out = B.accounts(spark, [("1", "x")]), os.path.join(workdir, "ledger")
    days = ["2026-01-02", "2026-01-03", "2026-02-01"]
    for kept in (days, days[1:]):
        lines = B.ledger(spark, [("1", day, "t", 1, 0) for day in kept])
        for f1, f2 in (("2026-01-01", "2026-01-31"), ("2026-02-01", "2026-02-28")):
            files.land_ledger(landing.ledger_landing(lines, accounts, f1, f2), out, f1, f2)
        assert sorted(str(r["posting_date"]) for r in spark.read.parquet(out).collect()) == kept


def test_repeated_batch_spares_documents_that_got_their_id_later(spark, workdir):
    # One stored document, one upload, and a feed that names the upload's later id 2; all made up for the test.
    stored = spark.createDataFrame([(1, *[None] * 11, "Cargado")], schemas.PRODUCT_DOCUMENTS)
    upload = [(7, "a.pdf", "a", *[None] * 8, dt.datetime(2026, 1, 2), b"abc")]
    uploads = spark.createDataFrame(upload, schemas.DOCUMENT_UPLOADS)
    changes = spark.createDataFrame(
        [(1, 1, "estado", "Aprobado", dt.datetime(2026, 1, 3)), (2, 2, "borrar", None, dt.datetime(2026, 1, 3))], schemas.DOCUMENT_CHANGES
    )
    store = RegistryStore(spark, os.path.join(workdir, "registry"))
    for _ in range(2):
        store.apply(uploads, changes, initial=stored)
        registry, attachments, mark = store.read()
        assert sorted((r["id"], r["Estado"]) for r in registry.collect()) == [(1, "Aprobado"), (2, "Cargado")]
        assert [bytes(r["content"]) for r in attachments.collect()] == [b"abc"] and mark == 2
    # A delete that arrives once the document exists does apply, and its file goes with it.
    store.apply(uploads, changes.unionByName(changes.where("seq = 2").withColumn("seq", F.lit(3).cast("long"))))
    registry, attachments, mark = store.read()
    assert [r["id"] for r in registry.collect()] == [1] and attachments.count() == 0 and mark == 2


def test_command_line_lands_a_period_and_updates_the_registry(spark, sf0001, workdir, capsys):
    from closebook.__main__ import main

    landed, registry = os.path.join(workdir, "landed"), os.path.join(workdir, "registry")
    main(["land", sf0001, "--f1", "2026-02-01", "--f2", "2026-02-28", "--out", landed])
    expected = jobs.ledger_landing(spark, sf0001, "2026-02-01", "2026-02-28").count()
    assert spark.read.parquet(os.path.join(landed, "ledger")).count() == expected > 0
    main(["update_registry", sf0001, "--out", registry])
    assert "version 1" in capsys.readouterr().out
    assert RegistryStore(spark, registry).read()[0].count() == jobs.registry_snapshot_apply(spark, sf0001).count()


def test_treaty_store_takes_batches_in_any_shape(spark, sf0001, workdir, monkeypatch):
    feed = Tables(spark, sf0001).treaty_changes
    rows = lambda df: sorted(map(tuple, df.collect()))
    store = TreatyStore(spark, os.path.join(workdir, "treaties"))
    assert store.read()[0].count() == 0 and store.read()[1] == 0
    middle = feed.agg(F.expr("percentile_approx(seq, 0.5)")).first()[0]
    early, late = feed.where(F.col("seq") <= middle), feed.where(F.col("seq") > middle)
    store.apply(early)
    ids = {r["Contrato_Real"]: r["id"] for r in store.read()[0].collect()}
    # Another run commits the same version while this one is writing.
    other, commit = TreatyStore(spark, store.versions.root), store.versions.commit
    calls = []

    def beaten(version, tables):
        calls.append(version)
        if len(calls) == 1:
            other.apply(early)
        return commit(version, tables)

    monkeypatch.setattr(store.versions, "commit", beaten)
    assert store.apply(late) == 3 and calls == [2, 3]
    snapshot, mark = store.read()
    assert rows(snapshot) == rows(jobs.treaty_registry_snapshot(spark, sf0001))
    assert all(ids.get(r["Contrato_Real"], r["id"]) == r["id"] for r in snapshot.collect())
    assert mark == feed.where("accion = 'alta'").select("Contrato_Real").distinct().count()
