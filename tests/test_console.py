"""Previews print rows of tables and of streams."""

from trendlens.sources.console import preview


def test_preview_prints_the_first_rows_whole(spark, capsys):
    long = "word " * 30
    assert preview(spark.createDataFrame([(long,), ("second",), ("third",)], "full_text string").coalesce(1), n=2) is None
    shown = capsys.readouterr().out
    assert long in shown and "second" in shown and "third" not in shown


def test_preview_of_a_stream_starts_a_console_query(spark):
    query = preview(spark.readStream.format("rate").load(), n=5)
    try:
        assert query.isActive
    finally:
        query.stop()
