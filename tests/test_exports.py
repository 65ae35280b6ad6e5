"""Sinks: each written result reads back equal to what was written."""

from __future__ import annotations


def test_quoted_csv_keeps_spaces_quotes_and_empty_text(spark, tmp_path):
    from starforge.operators import sinks
    # Made-up rows with the awkward characters a CSV export must survive.
    rows = [(' lead, "quoted" ', "", "trail  "), ("Ã©tÃ©", "x,y", '""')]
    df = spark.createDataFrame(rows, "a string, b string, c string")
    sinks.write_csv_quoted(df, str(tmp_path / "q"))
    text = "".join(p.read_text() for p in (tmp_path / "q").glob("part-*"))
    assert '"a","b","c"' in text and '" lead, ""quoted"" "' in text
    back = spark.read.schema(df.schema).options(**sinks.CSV_READ_BACK_OPTIONS).csv(str(tmp_path / "q"))
    assert sorted(map(tuple, back.collect())) == sorted(rows)
