"""Typed table I/O: explicit schemas, Parquet round trip, absent tables."""

from __future__ import annotations

from leaselens.sources.tables import SCHEMAS, read_table, read_tables, write_tables

from conftest import tables_dir


def test_round_trip_all_tables(spark, tmp_path):
    src = tables_dir("sf0.001")
    tables = read_tables(spark, src)
    assert set(tables) == set(SCHEMAS)
    out = str(tmp_path / "snapshot")
    write_tables(tables, out)
    back = read_tables(spark, out)
    for name, df in tables.items():
        assert back[name].schema == SCHEMAS[name]
        assert sorted(map(tuple, back[name].collect()), key=repr) == \
            sorted(map(tuple, df.collect()), key=repr), name


def test_absent_table_loads_empty(spark, tmp_path):
    df = read_table(spark, str(tmp_path), "devices")
    assert df.count() == 0 and df.schema == SCHEMAS["devices"]


def test_command_line_lists_every_job():
    from leaselens.__main__ import job_names

    names = job_names()
    assert "login_mappings" in names and "sync_cycle" in names and len(names) >= 81
