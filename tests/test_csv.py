"""CSV export and import of made-up values that are easily lost on the way."""

import pytest

from retailscope.sources.csv import read_csv_declared, write_csv


@pytest.mark.parametrize("multi_line", [False, True])
def test_text_comes_back_unchanged(spark, tmp_path, multi_line):
    rows = [(1, " Ng ", 1.5), (2, "", None), (3, None, float("inf")), (4, 'say "a, b"', 0.0), (5, "NA", -2.0), (6, "\tx", 1.0)]
    rows += [(7, "two\nlines", 3.0)] if multi_line else []
    table = spark.createDataFrame(rows, "id long, name string, value double")
    write_csv(table, str(tmp_path / "out"))
    got = read_csv_declared(spark, str(tmp_path / "out"), table.schema, multi_line=multi_line)
    assert sorted(map(tuple, got.collect())) == rows
