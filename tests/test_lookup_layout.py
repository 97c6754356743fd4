"""The stored layout: every row once, and lookups that skip most files."""

from claimsbook.plans import expenses
from claimsbook.sinks.lookup_layout import lookup_costs, write_for_lookups


def test_lookups_skip_files(spark, sf001, scratch):
    table = expenses.expenses(spark, sf001)
    write_for_lookups(table, f"{scratch}/t")
    stored = spark.read.parquet(f"{scratch}/t")
    assert stored.columns == table.columns
    assert sorted(map(tuple, stored.collect()), key=repr) == sorted(map(tuple, table.collect()), key=repr)
    costs = lookup_costs(stored).collect()
    files = len(stored.inputFiles())
    for kind, column in (("operator", "tax_id"), ("quarter", "concat(year, '-', quarter)")):
        rows = {r.value: r for r in costs if r.kind == kind}
        held = stored.selectExpr(f"{column} AS value", "input_file_name() AS file").groupBy("value")
        found = {r.value: r for r in held.agg({"*": "count", "file": "collect_set"}).collect()}
        assert {v: r.rows for v, r in rows.items()} == {v: r[1] if isinstance(r[1], int) else r[2] for v, r in found.items()}
        for v, r in rows.items():
            opened = next(x for x in found[v] if isinstance(x, list))
            assert r.files == files >= 16 and len(opened) <= r.files_read <= files
        assert sum(r.files_read for r in rows.values()) <= len(rows) * files / 2


def test_few_rows(spark, scratch):
    from decimal import Decimal

    schema = "tax_id string, legal_name string, quarter smallint, year smallint, amount decimal(18,2)"
    table = spark.createDataFrame([("00000000000001", None, 1, 2024, Decimal(5))], schema)
    write_for_lookups(table, f"{scratch}/one")
    got = lookup_costs(spark.read.parquet(f"{scratch}/one")).collect()
    assert sorted(map(tuple, got)) == [("operator", "00000000000001", 1, 1, 1), ("quarter", "2024-1", 1, 1, 1)]
    write_for_lookups(table.limit(0), f"{scratch}/none")
    assert lookup_costs(spark.read.parquet(f"{scratch}/none")).collect() == []
