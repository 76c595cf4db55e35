"""Exports with different columns in one table."""

import datetime as dt

import pytest

from tests.helpers import bag
from tiered.plans.evolution import append_export, read_exports
from tiered.session import list_entries

SCHEMA = "user_id long, name string, age int, joined date"
OLDER = 'joined,name,user_id\n2025-01-02,"Ann, A.",1\n,,2\n,,2\n'
NEWER = "user_id,name,age,joined,nick\n3,Bo,40,2026-01-02,007\n"


@pytest.mark.parametrize("order", [("older", "newer"), ("newer", "older")])
def test_either_order_gives_the_same_table(spark, tmp_folder, order):
    schema, changes = spark.createDataFrame([], SCHEMA).schema, {}
    for name, text in (("older", OLDER), ("newer", NEWER)):
        with open(f"{tmp_folder}/{name}.csv", "w") as f:
            f.write(text)
    table = f"{tmp_folder}/users"
    for name in order:
        changes[name] = bag(append_export(spark, f"{tmp_folder}/{name}.csv", table, name, schema).collect())
        first = list_entries(spark, f"{table}/export={order[0]}")
    assert list_entries(spark, f"{table}/export={order[0]}") == first
    rows = [(1, "Ann, A.", None, dt.date(2025, 1, 2)), (2, None, None, None), (2, None, None, None), (3, "Bo", 40, dt.date(2026, 1, 2))]
    assert bag(read_exports(spark, table, schema).collect()) == bag(rows)
    assert {r.nick for r in read_exports(spark, table).collect()} == {None, "007"}
    expected = {"older": {("older", "age", "lacking")}, "newer": set()}
    expected[order[1]] |= {("newer", "age", "added"), ("newer", "nick", "added")} if order[1] == "newer" else {("older", "nick", "lacking")}
    assert {name: set(found) for name, found in changes.items()} == expected

    append_export(spark, f"{tmp_folder}/{order[0]}.csv", table, order[0], schema)
    assert read_exports(spark, table).count() == 4
