"""Tables as text files and back. All values are made up for the tests."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import types as T

from lendspark.plans import jobs
from lendspark.sources import text_files
from lendspark.sources.schemas import LENDING_TABLES
from lendspark.sources.tables import read_table

SCHEMA = T.StructType([T.StructField(name, kind) for name, kind in (
    ("id", T.LongType()), ("amount", T.DecimalType(5, 2)), ("note", T.StringType()), ("agreed", T.BooleanType()), ("day", T.DateType()),
    ("at", T.TimestampType()))])
FULL = (Decimal("1.10"), "x", True, dt.date(2024, 2, 29), dt.datetime(2024, 1, 1, 1, 2, 3, 456789))


def test_any_text_survives(spark, tmp_path):
    texts = [None, "", " ", '"', '""', 'say "no", or', "a,b", "\n", "two\r\nlines\r", "back\\slash\\", '\\"', "\\N", "null", "#x", " é\t ", "'", ",", "long, " * 5000,
             " ", '"\n"', "x\\\n"]
    rows = [(i, None if i % 3 else FULL[0], text, None if i % 2 else False, *FULL[3:]) for i, text in enumerate(texts)] + [(None,) * 6, (None,) * 6]
    table = spark.createDataFrame(rows, SCHEMA)
    text_files.write_csv(table.limit(1), str(tmp_path / "t"))
    text_files.write_csv(table.repartition(3), str(tmp_path / "t"))
    found = [tuple(r) for r in text_files.read_csv(spark, str(tmp_path / "t"), SCHEMA).collect()]
    assert sorted(found, key=str) == sorted([(*row, None) for row in rows], key=str)


def test_broken_records_are_kept_aside_with_their_text(spark, tmp_path):
    good = '1,1.10,"x",true,2024-02-29,2024-01-01 01:02:03.456789'
    broken = ["2,1.10,x", good + ",more", "x,1.10,x,true,2024-02-29,2024-01-01 00:00:00", "3,1.101,x,true,,", "4,1000.00,x,true,,", "5,,x,maybe,,",
              '6,,"a, b",,2024-02-30,', "7,,x,,,noon"]
    (tmp_path / "a.csv").write_text("\n".join(["id,amount,note,agreed,day,at", good, *broken, good, ""]))
    found = text_files.read_csv(spark, str(tmp_path), SCHEMA).collect()
    assert [tuple(r)[:-1] for r in found if r[-1] is None] == [(1, *FULL)] * 2
    assert sorted(r[-1] for r in found if r[-1] is not None) == sorted(broken)
    assert all(set(tuple(r)[:-1]) == {None} for r in found if r[-1] is not None)


def test_lending_tables_come_back_equal(spark, book, tmp_path):
    jobs.exchange_csv_tables(spark, book, str(tmp_path))
    tables = jobs.read_csv_tables(spark, str(tmp_path / "text"), str(tmp_path / "again"))
    for name in LENDING_TABLES:
        given = read_table(spark, book, name)
        assert tables[name].schema.names == given.schema.names and tables[name].count() == given.count()
        assert given.exceptAll(tables[name]).count() == 0
    assert spark.read.parquet(str(tmp_path / "again" / "broken")).count() == 0
