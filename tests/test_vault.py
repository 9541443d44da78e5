from pyspark.sql import functions as F

from ledgerloom.plans import vault as V
from ledgerloom.plans import vault_sql as S
from tests.oracle import assert_same_rows


def test_scan_csv_typed_matches_sql(spark, sf001):
    from ledgerloom.sources.landing import scan_csv_typed
    from ledgerloom.sources.tables import read_table
    df = scan_csv_typed(read_table(spark, sf001, "landed_files"), read_table(spark, sf001, "file_lines"))
    assert_same_rows(df, sf001, S.SCAN_CSV_TYPED_SQL)


def test_scan_csv_corrupt_matches_sql(spark, odd):
    from ledgerloom.sources.landing import scan_csv_corrupt
    from ledgerloom.sources.tables import read_table
    df = scan_csv_corrupt(read_table(spark, odd, "landed_files"), read_table(spark, odd, "file_lines"))
    assert_same_rows(df, odd, S.SCAN_CSV_CORRUPT_SQL)


def test_hashes_match_sql(spark, sf001):
    for query, sql in [(V.id_hash_query, S.ID_HASH_SQL), (V.sid_hash_query, S.SID_HASH_SQL),
                       (V.diff_hash_query, S.DIFF_HASH_SQL), (V.record_hash_query, S.RECORD_HASH_SQL)]:
        assert_same_rows(query(spark, sf001), sf001, sql)


def test_landing_zone_core_matches_sql(spark, sf001):
    core = V.ingest_landing_zone_query(spark, sf001).drop("insert_tst")
    assert_same_rows(core, sf001, S.CORE_AFTER_LANDING_ZONE_SQL)


def test_load_counts_match_sql(spark, odd):
    assert_same_rows(V.load_counts_query(spark, odd), odd, S.VAULT_LOAD_COUNTS_SQL)


def test_unseen_versions_match_sql(spark, sf001):
    assert_same_rows(V.unseen_versions_query(spark, sf001), sf001,
                     S.UNSEEN_VERSIONS_OF_LATEST_LOAD_SQL)


def test_quarantine_matches_sql(spark, odd):
    assert_same_rows(V.quarantine_query(spark, odd), odd, S.VAULT_QUARANTINE_SQL)
