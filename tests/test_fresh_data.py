"""Global positions on larger tables, and reports over tables that change."""

import pytest
from bramble.plans import chars, news
from bramble.streaming.common import previous_version, write_version


def test_samples_and_batches_have_their_exact_size(spark, data_root):
    tables = f"{data_root}/sf0.1"
    assert chars.char_minibatches(spark, tables).groupBy("batch_id").count().select("count").distinct().collect() == [(200,)]


def test_a_replaced_table_gives_its_own_words(spark, tmp_path):
    # Made-up corpus lines.
    for word in ("heather", "bracken"):
        lines = spark.createDataFrame([(f"<doc id=Soils/1> {word} {word}",)], "line string")
        lines.write.mode("overwrite").parquet(f"{tmp_path}/news_lines.parquet")
        assert [r["word"] for r in news.news_vocabulary(spark, str(tmp_path)).collect()] == [word]


def test_only_committed_snapshots_are_read(spark, tmp_path):
    table = str(tmp_path / "totals")
    write_version(spark.range(1), table, 1)
    write_version(spark.range(2), table, 2)
    (tmp_path / "totals" / "version=0000000002" / "_SUCCESS").rename(tmp_path / "marker")
    assert previous_version(spark, table, 9, "id long").count() == 1
    (tmp_path / "totals" / "version=0000000001" / "_SUCCESS").rename(tmp_path / "marker1")
    assert previous_version(spark, table, 9, "id long").count() == 0
    write_version(spark.range(3), table, 2)
    assert previous_version(spark, table, 9, "id long").count() == 3


def test_a_failed_read_of_a_snapshot_raises(spark, tmp_path):
    table = str(tmp_path / "totals")
    write_version(spark.range(1), table, 1)
    for part in (tmp_path / "totals" / "version=0000000001").glob("*part-*"):
        # Deliberately damaged file.
        part.write_bytes(b"damaged")
    with pytest.raises(Exception):
        previous_version(spark, table, 9, "id long").collect()
