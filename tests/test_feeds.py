"""The load of any target table against a plain load of one file after another."""

import datetime as dt
import hashlib
import os
import re
import uuid
from collections import Counter
from decimal import Decimal, InvalidOperation

import duckdb
import pytest
from pyspark.sql import functions as F

from ledgerloom.plans import feeds as P
from ledgerloom.sources.tables import read_table
from tests.conftest import data_root

DECIMAL = re.compile(r"decimal\((\d+),(\d+)\)")


def typed(text, kind):
    """The value's text as it is hashed, None if it does not parse."""
    if text is None or text == "":
        return None
    if kind in ("bigint", "int"):
        bound = 2 ** (63 if kind == "bigint" else 31)
        return str(int(text)) if re.fullmatch("[+-]?[0-9]+", text) and -bound <= int(text) < bound else None
    if match := DECIMAL.match(kind):
        size, scale = map(int, match.groups())
        if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", text):
            return None
        try:
            value = Decimal(text).quantize(Decimal(1).scaleb(-scale), "ROUND_HALF_UP")
        except InvalidOperation:
            return None
        return f"{value:f}" if abs(value) < 10 ** (size - scale) else None
    try:
        if kind == "date":
            return text if re.fullmatch(r"\d{4}-\d\d-\d\d", text) and dt.date.fromisoformat(text) else None
        if kind == "timestamp":
            if not re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", text):
                return None
            value = dt.datetime.fromisoformat(text + "+00:00") - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
            return str(value // dt.timedelta(microseconds=1))
    except ValueError:
        return None
    return text


def fields(line):
    found = re.findall(r'((?:"(?:[^"]|"")*"|[^,"])*),', line + ",")
    return [f[1:-1].replace('""', '"') if len(f) > 1 and f[0] == f[-1] == '"' else f for f in found]


def digest(values):
    return hashlib.md5("".join("N" if v is None else f"{len(v)}:{v}" for v in values).encode()).hexdigest()


def one_by_one(folder):
    """Core rows after loading the files one after another, in plain Python."""
    con = duckdb.connect()
    lines = {}
    for file_id, line_no, line in con.sql(
            f"select * from '{folder}/feed_lines.parquet' order by file_id, line_no").fetchall():
        lines.setdefault(file_id, []).append((line_no, line))
    columns = {}
    for table, _, name, kind in con.sql(f"select * from '{folder}/feed_columns.parquet' order by 1, 2").fetchall():
        columns.setdefault(table, {})[name] = kind
    specs = {row[0]: row for row in con.sql(
        "select spec_id, lower(table_name), lower(target_database), tenant_name, source_system, id_fields, sid_fields, "
        f"partitions from '{folder}/feed_specs.parquet'").fetchall()}
    core, result = set(), Counter()
    for file_id, spec_id, process_id in con.sql(
            f"select file_id, spec_id, process_id from '{folder}/feed_files.parquet' order by process_id").fetchall():
        if spec_id not in specs or not (specs[spec_id][3] or "").strip():
            continue
        _, table, database, tenant, source, id_fields, sid_fields, partitions = specs[spec_id]
        types, batch = columns[table], []
        order = [*types, "tenant_name", "source_system"]
        order = [c for c in order if c not in partitions] + [p for p in partitions if p != "process_id"]
        for line_no, line in lines.get(file_id, []):
            line = line.removesuffix("\r")
            if not line_no or not line:
                continue
            found = fields(line)
            row = {name: typed(found[i] if i < len(found) else None, kind) for i, (name, kind) in enumerate(types.items())}
            if any(value is not None for value in row.values()):
                row |= {"tenant_name": tenant, "source_system": source}
                id_key, sid_key = (digest([row[n] for n in sorted(x.lower() for x in keys)]) for keys in (id_fields, sid_fields))
                content = [row[name] for name in order]
                diff = digest(content)
                batch.append((f"{database}.{table}", process_id, tenant, source, id_key, sid_key, diff,
                              digest([*content, id_key, diff])))
        new = [row for row in batch if (row[0], tenant, row[4], row[6]) not in core]
        core |= {(row[0], tenant, row[4], row[6]) for row in new}
        result.update(new)
    return result


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_core_tables_equal_one_load_after_another(spark, scale):
    folder = os.path.join(data_root(), scale)
    want = one_by_one(folder)
    assert len(want) > 500
    assert Counter(tuple(row) for row in P.load_tables_query(spark, folder).collect()) == want


@pytest.fixture
def loaded(spark, sf0001, tmp_path):
    feeds, prefix = P.Feeds.read(spark, sf0001), f"test_{uuid.uuid4().hex[:8]}_"
    P.create_listed_tables(spark, read_table(spark, sf0001, "feed_columns"), feeds.specs, str(tmp_path), prefix)
    refused = P.load_tables(spark, feeds, str(tmp_path), prefix=prefix)
    return feeds, prefix, refused


def test_replays_add_raw_rows_only_and_reruns_add_none(spark, loaded, tmp_path):
    feeds, prefix, _ = loaded
    raw = f"`{prefix}raw`.tickets"
    core, n_raw = P.core_versions(spark, feeds.specs, prefix).count(), spark.table(raw).count()
    P.load_tables(spark, feeds, str(tmp_path), prefix=prefix)
    assert (P.core_versions(spark, feeds.specs, prefix).count(), spark.table(raw).count()) == (core, n_raw)
    again = P.Feeds(feeds.files.withColumn("process_id", F.col("process_id") + 10 ** 15), feeds.lines, feeds.specs)
    P.load_tables(spark, again, str(tmp_path), prefix=prefix)
    assert (P.core_versions(spark, feeds.specs, prefix).count(), spark.table(raw).count()) == (core, 2 * n_raw)
    # A run that stopped before its log entries is repeated.
    for database in ("core", "core_eu"):
        spark.sql(f"TRUNCATE TABLE `{prefix}{database}`.{P.LOG}")
    P.load_tables(spark, feeds, str(tmp_path), prefix=prefix)
    assert (P.core_versions(spark, feeds.specs, prefix).count(), spark.table(raw).count()) == (core, 2 * n_raw)


def test_tables_follow_the_specs(spark, loaded, tmp_path):
    feeds, prefix, refused = loaded
    assert spark.table(f"`{prefix}core`.price_list").columns[-6:] == [
        "price_key", "price_source_key", "diff_hash", "record_hash", "source_system", "region"]
    assert P.file_types(spark, f"{prefix}raw", "price_list") == {
        "sku": "string", "region": "string", "id": "bigint", "unit_price": "decimal(18,4)", "valid_on": "date"}
    assert {row.reason for row in refused.collect()} <= {"no_tenant"}
    files = feeds.files.join(refused, "file_id", "left_anti").count()
    folders = [path for path in (tmp_path / "quarantine").rglob("base_name=*")]
    assert len(folders) == files


def test_specs_that_disagree_are_refused(spark, sf0001):
    specs = P.Feeds.read(spark, sf0001).specs
    changed = specs.withColumn("id_field_name", F.when(F.col("spec_id") == 1, "other_key").otherwise(F.col("id_field_name")))
    with pytest.raises(ValueError, match="disagree"):
        P.targets(changed)
