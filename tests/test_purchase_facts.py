"""Purchase facts against a plain lookup of each purchase's account."""

import datetime as dt
import os
from collections import Counter

import duckdb
import pytest

from ledgerloom.plans import purchase_facts as P
from ledgerloom.plans.vault_sql import HASHED_RAW_ROWS_CTE
from tests.conftest import data_root
from tests.oracle import duck_rows
from tests.test_feeds import fields, typed

UTC = dt.timezone.utc


def micros(moment):
    if moment is None:
        return None
    moment = moment if moment.tzinfo else moment.replace(tzinfo=UTC)
    return (moment - dt.datetime(1970, 1, 1, tzinfo=UTC)) // dt.timedelta(microseconds=1)


def expected(folder):
    con = duckdb.connect()
    types = dict(con.sql(f"select column_name, data_type from '{folder}/feed_columns.parquet' "
                         "where lower(table_name) = 'purchases' order by position").fetchall())
    purchases = {}
    for database, tenant, source, line in con.sql(
            f"select lower(source_database), tenant_name, source_system, line from '{folder}/feed_lines.parquet' "
            f"join '{folder}/feed_files.parquet' using (file_id) join '{folder}/feed_specs.parquet' using (spec_id) "
            "where lower(table_name) = 'purchases' and trim(tenant_name) <> '' and line_no > 0 "
            "order by process_id, line_no").fetchall():
        texts = fields(line.removesuffix("\r"))
        row = [typed(texts[i] if i < len(texts) else None, kind) for i, kind in enumerate(types.values())]
        if row[0] is not None:
            purchases[database, tenant, source, row[0]] = row[1:]
    accounts = {}
    for tenant, account, country, status, known_at in duck_rows(folder, f"""
            WITH {HASHED_RAW_ROWS_CTE}
            SELECT tenant_name, r.id, country, status, coalesce(extracted_at, landed_at) AS known_at
            FROM raw_rows r JOIN landed_files f USING (file_id) WHERE r.id IS NOT NULL
            ORDER BY known_at, r.process_id, line_no""")[1]:
        accounts.setdefault((tenant, str(account)), {})[micros(known_at)] = country, status, micros(known_at)
    result = Counter()
    for key, details in purchases.items():
        versions, placed_at = accounts.get((key[1], details[0])), details[1]
        found = None, None, None
        if versions and placed_at is not None:
            earlier = [at for at in versions if at <= int(placed_at)]
            found = versions[max(earlier) if earlier else min(versions)]
        result[(*key, *details, *found)] += 1
    return result


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_facts_equal_plain_lookup(spark, scale):
    folder = os.path.join(data_root(), scale)
    want = expected(folder)
    found = P.purchase_facts_query(spark, folder).selectExpr(
        *P.PURCHASE[:3], "string(id)", "string(account_id)", "string(unix_micros(placed_at))", "string(total)", "currency",
        "channel", "country", "status", "unix_micros(known_at)").collect()
    assert len(want) > 100 and Counter(map(tuple, found)) == want


def test_times_that_meet(spark):
    day = dt.datetime(2026, 3, 1, 12)
    accounts = spark.createDataFrame(
        [("t", 1, "a", "open", day, 1, 1), ("t", 1, "b", "open", day, 2, 1), ("t", 1, None, None, day + dt.timedelta(days=2), 3, 1),
         ("other", 2, "x", "open", day, 1, 2)],
        "tenant_name string, id bigint, country string, status string, known_at timestamp, process_id bigint, line_no int")
    asked = {1: (1, day), 2: (1, day - dt.timedelta(days=9)), 3: (1, day + dt.timedelta(days=1)), 4: (1, day + dt.timedelta(days=3)),
             5: (2, day), 6: (None, day), 7: (1, None), 8: (1, day - dt.timedelta(hours=1))}
    purchases = spark.createDataFrame([(i, "t", *row) for i, row in asked.items()],
                                      "id bigint, tenant_name string, account_id bigint, placed_at timestamp")
    found = {row.id: (row.country, row.known_at) for row in P.with_account(purchases, accounts).collect()}
    assert found == {1: ("b", day), 2: ("b", day), 3: ("b", day), 4: (None, day + dt.timedelta(days=2)),
                     5: (None, None), 6: (None, None), 7: (None, None), 8: ("b", day)}
