"""Publishing tables in a catalog database and reading them back by name."""

from __future__ import annotations

import pytest

from socialpulse.sources import catalog
from socialpulse.sources.schemas import SCHEMAS, TABLE_NAMES
from tests.network import network, ts


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_rerun_replaces_tables_as_a_whole(spark, zone):
    late = ts("07-08 10:00").replace(microsecond=500_000)
    early = ts("07-08 10:00").replace(microsecond=499_999)
    t = network(spark, likes=[(2, 10, late), (2, 10, early), (3, 10, None)])
    tables = {name: t.table(name) for name in TABLE_NAMES}
    tables["tags"] = tables["tags"].drop("created_at")
    database = "network_" + zone[:2].lower()
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        for _ in range(2):
            catalog.publish_tables(spark, tables, database, "2025-02-01 00:00:00")
            times = {row["table_name"]: tuple(row)[1:] for row in catalog.published_times(spark, database).collect()}
            assert times["likes"] == (3, 1, ts("07-08 10:00"), late.replace(second=1, microsecond=0))
            assert times["tags"] == (3, 0, *[ts("02-01").replace(year=2025)] * 2)
            assert times["photo_tags"] == (4, None, None, None)
        # A smaller load leaves no rows of the larger one.
        catalog.publish_tables(spark, {"likes": t.likes.limit(1)}, database, "2025-02-01 00:00:00")
        assert spark.table(f"{database}.likes").count() == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert {table.name for table in spark.catalog.listTables(database)} == set(TABLE_NAMES)
    assert all(spark.table(f"{database}.{name}").schema == SCHEMAS[name] for name in TABLE_NAMES)


def test_unknown_columns_are_refused(spark):
    extra = network(spark).tags.selectExpr("*", "1 AS views")
    with pytest.raises(ValueError):
        catalog.publish_tables(spark, {"tags": extra}, "network_extra", "2025-02-01 00:00:00")
