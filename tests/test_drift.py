"""Differences between two copies of a table."""

from martworks.sources.replicate import replication_drift


def test_drift_names_added_removed_and_changed_rows(spark):
    schema = "id long, name string, city string"
    before = spark.createDataFrame([(1, "a", None), (2, "b", "x"), (3, "c", "y"), (4, None, "z")], schema)
    after = spark.createDataFrame([(1, "a", None), (2, "B", None), (4, "", "z"), (5, "e", "y")], schema)
    there = {tuple(r) if not r[2] else (r[0], r[1], *r[2]) for r in ((r.id, r.change, tuple(r.changed_columns)) for r in replication_drift(before, after, "id").collect())}
    assert there == {(2, "changed", "name", "city"), (3, "removed", ()), (4, "changed", "name"), (5, "added", ())}
    back = {(r.id, r.change) for r in replication_drift(after, before, "id").collect()}
    assert back == {(2, "changed"), (3, "added"), (4, "changed"), (5, "removed")}
