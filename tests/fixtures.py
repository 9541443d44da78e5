"""Small landing zones built inside tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.plans.vault import LandingZone

LANDED_FILES_DDL = ("file_id bigint, path string, kind string, spec_id bigint, process_id bigint, "
                    "extracted_at timestamp, landed_at timestamp")
FILE_LINES_DDL = "file_id bigint, line_no int, line string"
LOAD_SPECS_DDL = ("spec_id bigint, table_name string, source_database string, "
                  "target_database string, tenant_name string, source_system string, "
                  "id_fields array<string>, id_field_name string, sid_fields array<string>, "
                  "sid_field_name string, partitions array<string>, on_bad string")

HEADER = "id,name,email,country,amount,opened_on,status"
T0 = dt.datetime(2026, 1, 1)


def spec(spec_id, tenant, source="crm", on_bad="copy", id_fields=("id",)):
    return (spec_id, "Accounts", "raw", "core", tenant, source, list(id_fields), "id_hash",
            ["source_system", "id"], "sid_hash", ["process_id", "tenant_name"], on_bad)


def zone(spark: SparkSession, files: list[tuple], specs: list[tuple]) -> LandingZone:
    """``files``: (file_id, spec_id, process_id, [data lines], kind); a header
    line is added to account files."""
    landed, lines = [], []
    for file_id, spec_id, pid, data, *kind in files:
        kind = kind[0] if kind else "account_csv"
        landed.append((file_id, f"/landing/f{file_id}.csv", kind, spec_id, pid,
                       T0 + dt.timedelta(hours=pid), T0 + dt.timedelta(hours=pid, minutes=5)))
        body = ([HEADER] if kind == "account_csv" else []) + list(data)
        lines += [(file_id, i, text) for i, text in enumerate(body)]
    return LandingZone(spark.createDataFrame(landed, LANDED_FILES_DDL),
                       spark.createDataFrame(lines, FILE_LINES_DDL),
                       spark.createDataFrame(specs, LOAD_SPECS_DDL))


def rows(df: DataFrame, *cols) -> list[tuple]:
    return sorted((tuple(r[c] for c in cols) for r in df.collect()),
                  key=lambda t: tuple((x is None, str(x)) for x in t))
