"""Operators against brute-force versions on small generated rows."""

import os
import random
from collections import Counter, defaultdict

import duckdb
from ledgerloom.operators.running import running_totals
from ledgerloom.plans import vault as V


def test_running_totals_match_python(spark):
    rnd = random.Random(7)
    data = [(i * 3 + rnd.randint(0, 2) * 0, rnd.randint(0, 9), rnd.randint(-5, 5)) for i in range(500)]
    df = spark.createDataFrame(data, "k bigint, a bigint, b bigint")
    got = {r["k"]: (r["a_cum"], r["b_cum"]) for r in
           running_totals(df, "k", ["a", "b"], num_ranges=7).collect()}
    sa = sb = 0
    for k, a, b in sorted(data):
        sa, sb = sa + a, sb + b
        assert got[k] == (sa, sb)


def _exact(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in ("landed_files", "file_lines", "load_specs", "prediction_requests", "token_log"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
    return con.sql(sql).fetchall()


def test_history_scan_reads_only_key_columns(spark):
    from ledgerloom.session import work_folder
    from tests.fixtures import spec, zone
    z = zone(spark, [(1, 1, 10, ["1,a,,,1.00,,"])], [spec(1, "t1")])
    tables = V.VaultTables(work_folder(spark, "plan"))
    V.run_landing_zone(spark, z, tables)
    hashed = V.with_hashes(V.stamp(V.batch_rows(V.parsed_load_lines(z, V.account_loads(z))),
                                   V._epoch()), V.specs_for_hashing(z))
    delta = V.insert_only_delta(hashed.select(*V.CORE_COLUMNS), V.read_core(spark, tables),
                                V.CHANGE_KEY, "process_id")
    plan = delta._jdf.queryExecution().executedPlan().toString()
    core_scans = [line for line in plan.splitlines() if "FileScan parquet [" in line
                  and "id_hash" in line]
    assert core_scans, plan
    for line in core_scans:
        read = line.split("FileScan parquet [")[1].split("]")[0]
        assert sorted(c.split("#")[0] for c in read.split(",")) == [
            "diff_hash", "id_hash", "process_id", "tenant_name"]
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
