"""Every standard run equals its reference SQL on the small and the odd tables."""

import pytest

from hourglass.plans import standard, standard_sql
from tests.conftest import data_dir
from tests.oracle import assert_same, duck, duck_rows, spark_rows


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(standard_sql.STANDARD_SQL))
def test_matches_reference_sql(spark, name, scale):
    tables = data_dir(scale)
    df = getattr(standard, name)(spark, tables)
    expected = duck_rows(duck(tables), standard_sql.STANDARD_SQL[name], df.columns)
    assert_same(spark_rows(df), expected)


def test_a_partitioned_ledger_has_few_files(spark, tmp_path):
    """A task writes whole ranges of months, not a file for every month of the ledger."""
    written = standard.write_ledger_partitioned(spark, data_dir("odd"), out=str(tmp_path / "out"))
    months = written.select("end_month").distinct().count()
    assert len(written.inputFiles()) <= months + int(spark.conf.get("spark.sql.shuffle.partitions"))
