"""Edge cases on small rows built here, with expected values worked out by hand."""

import decimal
import os

from pyspark.sql import functions as F

from ledgerloom.functions.fingerprint import fingerprint
from ledgerloom.plans import vault as V
from ledgerloom.session import work_folder
from ledgerloom.sources.landing import parse_account_lines
from tests.fixtures import HEADER, rows, spec, zone

# Account lines with one oddity each (all values are made up for the test).
ODD_LINES = [
    "1,ann,,,10.50,,",                       # 1 plain, sparse
    '2,"bo, jr",b@x,DE,20.00,2020-01-31,ok',  # 2 quoted comma
    ",cy,,,30.00,,",                         # 3 empty id
    "x4,di,,,40.00,,",                       # 4 non-numeric id
    "5,ed,,,oops,,",                         # 5 bad amount
    "6,flo",                                 # 6 short line
    "7,gus,,,70.00,,,extra",                 # 7 extra field
    ",,,,,,",                                # 8 all empty
    "",                                      # 9 blank
    "\r",                                    # 10 lone carriage return
    '8,"say ""hi""",,,1.00,2020-02-30,ok\r',  # 11 doubled quotes, impossible date, CR
    "99999999999999999999,big,,,1.00,,",      # 12 id out of range
    "9,  Ünï  ,,,-5.5,,",                    # 13 spaces and Unicode kept, negative amount
    HEADER,                                  # 14 header repeated mid-file
]


def _parsed(spark):
    lines = spark.createDataFrame([(1, i, t.rstrip("\r")) for i, t in
                                   enumerate([HEADER_LINE] + ODD_LINES)],
                                  "file_id bigint, line_no int, text string")
    return {r["line_no"]: r for r in parse_account_lines(lines).collect()}


HEADER_LINE = "ID, Name ,EMAIL,country,amount,opened_on,status"


def test_csv_fields_and_malformed_flags(spark):
    p = _parsed(spark)
    assert 0 not in p and 9 not in p and 10 not in p          # header and blank lines
    assert p[1]["id"] == 1 and p[1]["amount"] == decimal.Decimal("10.50") and not p[1]["malformed"]
    assert p[2]["name"] == "bo, jr" and str(p[2]["opened_on"]) == "2020-01-31"
    assert p[3]["id"] is None and not p[3]["malformed"]
    assert p[4]["id"] is None and p[4]["malformed"] and p[4]["bad_record"] == ODD_LINES[3]
    assert p[5]["amount"] is None and p[5]["malformed"]
    assert p[6]["name"] == "flo" and p[6]["email"] is None and p[6]["malformed"]
    assert p[7]["amount"] == decimal.Decimal("70.00") and p[7]["malformed"]
    assert p[8]["id"] is None and p[8]["name"] is None and not p[8]["malformed"]
    assert p[11]["name"] == 'say "hi"' and p[11]["opened_on"] is None and p[11]["malformed"]
    assert p[11]["bad_record"] == ODD_LINES[10].rstrip("\r")
    assert p[12]["id"] is None and p[12]["malformed"]
    assert p[13]["name"] == "  Ünï  " and p[13]["amount"] == decimal.Decimal("-5.50")
    assert p[14]["malformed"] and p[14]["id"] is None


def test_malformed_does_not_depend_on_selected_columns(spark):
    lines = spark.createDataFrame([(1, 1, "x4,di,,,40.00,,"), (1, 2, "4,di,,,40.00,,")],
                                  "file_id bigint, line_no int, text string")
    only_flag = parse_account_lines(lines).where("malformed").select("line_no").collect()
    assert [r["line_no"] for r in only_flag] == [1]


def test_encoding_examples(spark):
    df = spark.createDataFrame(
        [(1, "ann", None, None, decimal.Decimal("10.50"), None, None, "crm", "t1")],
        "id bigint, name string, email string, country string, amount decimal(12,2), "
        "opened_on date, status string, source_system string, tenant_name string")
    cols = [F.col(c).cast("string") for c in df.columns]
    got = df.select(fingerprint(cols).alias("h"),
                    F.md5(F.lit("1:13:annNN5:10.50NN3:crm2:t1")).alias("want")).first()
    assert got["h"] == got["want"]
    one = df.select(fingerprint([F.col("id").cast("string")]).alias("h")).first()["h"]
    assert one == df.select(F.md5(F.lit("1:1")).alias("h")).first()["h"]


def test_null_positions_do_not_collide(spark):
    df = spark.createDataFrame([("a", None, "b"), ("a", "b", None)], "x string, y string, z string")
    hashes = [r["h"] for r in df.select(fingerprint([F.col("x"), F.col("y"), F.col("z")])
                                        .alias("h")).collect()]
    assert hashes[0] != hashes[1]


def test_id_field_order_does_not_matter(spark):
    data = ["1,ann,,DE,1.00,,"]
    a = V.hashed_raw_rows(zone(spark, [(1, 1, 10, data)], [spec(1, "t1", id_fields=("id", "country"))]))
    b = V.hashed_raw_rows(zone(spark, [(1, 1, 10, data)], [spec(1, "t1", id_fields=("country", "id"))]))
    assert rows(a, "id_hash") == rows(b, "id_hash")


def _run(spark, z):
    tables = V.VaultTables(work_folder(spark, "fixture"))
    V.run_landing_zone(spark, z, tables)
    return tables


def test_on_bad_copy_and_reject(spark):
    data = ODD_LINES[:8]
    z = zone(spark, [(1, 1, 10, data), (2, 2, 20, data)],
             [spec(1, "t1", on_bad="copy"), spec(2, "t2", on_bad="reject")])
    raw = V.hashed_raw_rows(z)
    by_tenant = dict(raw.groupBy("tenant_name").count().collect())
    assert by_tenant == {"t1": 7, "t2": 2}     # copy drops the all-empty line only
    q = V.quarantine_rows(V.parsed_load_lines(z, V.account_loads(z)))
    assert dict(q.groupBy("tenant_name").count().collect()) == {"t1": 3, "t2": 3}


def test_refused_without_tenant_or_spec(spark):
    z = zone(spark, [(1, 1, 10, ["1,a,,,1.00,,"]), (2, 2, 20, ["1,a,,,1.00,,"]),
                     (3, None, 30, ["1,a,,,1.00,,"]), (4, 9, 40, ["1,a,,,1.00,,"])],
             [spec(1, "t1"), spec(2, None)])
    refused = V.refused_loads(z)
    assert rows(refused, "file_id", "reason") == [(2, "no_tenant"), (3, "no_spec"), (4, "no_spec")]
    assert rows(V.account_loads(z), "file_id") == [(1,)]


def test_resume_matches_uninterrupted(spark):
    files = [(i, 1 + i % 2, 10 * i, [f"{i % 3},n{i % 4},,,1.00,,", "7,house,,,2.00,,"])
             for i in range(1, 9)]
    z = zone(spark, files, [spec(1, "t1"), spec(2, "t2")])
    straight = V.read_core(spark, _run(spark, z)).drop("insert_tst")

    class Stop(Exception):
        pass

    def stop_at(name):
        def hook(step):
            if step == name:
                raise Stop()
        return hook

    tables = V.VaultTables(work_folder(spark, "fixture-resume"))
    V.run_landing_zone(spark, z, tables, max_loads=2)
    for point in ("raw", "core", "quarantine"):
        try:
            V.run_landing_zone(spark, z, tables, max_loads=3, on_step=stop_at(point))
        except Stop:
            pass
    V.run_landing_zone(spark, z, tables)
    resumed = V.read_core(spark, tables).drop("insert_tst")
    cols = straight.columns
    assert rows(resumed, *cols) == rows(straight, *cols)
    raw_loads = V.read_raw(spark, tables).groupBy("process_id").count().count()
    assert raw_loads == 8


def test_quarantine_folders_per_tenant_process_and_file(spark):
    z = zone(spark, [(1, 1, 10, [",x,,,1.00,,"]), (2, 2, 20, [",y,,,1.00,,"])],
             [spec(1, "t1"), spec(2, "t2")])
    tables = _run(spark, z)
    found = sorted(os.path.relpath(root, tables.quarantine)
                   for root, _, names in os.walk(tables.quarantine)
                   if any(n.endswith(".csv") for n in names))
    assert found == ["tenant_name=t1/process_id=10/base_name=f1.csv",
                     "tenant_name=t2/process_id=20/base_name=f2.csv"]


def test_quarantine_has_a_folder_for_every_load_and_no_old_rows(spark):
    specs = [spec(1, "t1")]
    bad = zone(spark, [(1, 1, 10, [",x,,,1.00,,"]), (2, 1, 20, ["2,b,,,1.00,,"]), (3, 1, 30, [])], specs)
    tables = _run(spark, bad)
    folders = sorted(root.rsplit("/", 1)[-1] for root, folders, _ in os.walk(tables.quarantine)
                     if "base_name=" in root and not folders)
    assert folders == ["base_name=f1.csv", "base_name=f2.csv", "base_name=f3.csv"]
    assert rows(V.read_quarantine(spark, tables), "process_id", "name") == [(10, "x")]
    mended = zone(spark, [(1, 1, 10, ["1,x,,,1.00,,"])], specs)
    loads = V.account_loads(mended)
    V.write_quarantine(V.parsed_load_lines(mended, loads), loads, tables.quarantine)
    assert V.read_quarantine(spark, tables).count() == 0


def test_run_reports_refused_files(spark):
    z = zone(spark, [(1, 1, 10, ["1,a,,,1.00,,"]), (2, 2, 20, ["2,b,,,1.00,,"])],
             [spec(1, "t1"), spec(2, " ")])
    tables = _run(spark, z)
    refused = spark.read.parquet(tables.refused)
    assert rows(refused, "file_id", "reason") == [(2, "no_tenant")]
    assert V.read_raw(spark, tables).count() == 1


def test_runs_cancelled_mid_flight_converge(spark):
    files = [(i, 1, 10 * i, [f"{i % 4},n{i % 3},,,1.00,,", ",q,,,1.00,,"]) for i in range(1, 11)]
    z = zone(spark, files, [spec(1, "t1")])
    straight = V.read_core(spark, _run(spark, z)).drop("insert_tst")
    tables = V.VaultTables(work_folder(spark, "fixture-cancel"))
    for seconds in (0.3, 1.0, 2.0, 3.0):
        V.run_stopped_after(spark, z, tables, seconds, max_loads=4)
    V.run_landing_zone(spark, z, tables)
    resumed = V.read_core(spark, tables).drop("insert_tst")
    assert rows(resumed, *straight.columns) == rows(straight, *straight.columns)
    raw = V.read_raw(spark, tables)
    assert raw.count() == 20 and raw.groupBy("process_id").count().count() == 10
