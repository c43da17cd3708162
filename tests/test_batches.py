"""Tests for batched writes of large marts, which limit how much shuffle data is on disk at once."""

from collections import defaultdict
from contextlib import contextmanager
from datetime import date
from functools import reduce
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from martwright.operators.joins import lookup
from martwright.operators.slices import MAX_BATCHES, Slices
from martwright.sources.tables import Table
from martwright.staging import Workspace
from tests.builders import collect_sorted

AS_OF = date(2021, 2, 1)
MARTS = ("line_mart", "enriched_mart", "finance_mart")


@contextmanager
def small_batches():
    """Force batched writes for every mart and yield the row count of each write, by table."""
    original_save = DataFrameWriter.save
    row_counts_by_table = defaultdict(list)

    def save_and_count(writer, path, file_format, *args, **options):
        original_save(writer, path, file_format, *args, **options)
        batch_sizes = row_counts_by_table[Path(path).parents[1].name]
        written_df = writer._spark.read.load(path, file_format, writer._df.schema)
        batch_sizes.append(written_df.count() - sum(batch_sizes))

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("martwright.operators.slices.BATCH_ROWS", 1)
        patch.setattr(DataFrameWriter, "save", save_and_count)
        yield row_counts_by_table


@pytest.fixture
def work(spark):
    with Workspace(spark) as workspace:
        yield workspace


@pytest.fixture
def lines(spark, work, monkeypatch):
    """Stage order lines for four months and a null month, one file each, using 20-row slices."""
    monkeypatch.setattr("martwright.operators.slices.SLICE_ROWS", 20)
    monkeypatch.setattr("martwright.operators.slices.BATCH_ROWS", 1)
    lines_df = spark.range(500, numPartitions=5).selectExpr(
        "string(id) AS order_line_id",
        "if(id >= 450, 'huge', string(id DIV 2)) AS order_id",
        "make_date(2020, nullif(int(id DIV 100), 0), 1) AS day",
        "id % 7 AS kind",
    )
    return work.store(lines_df.selectExpr("*", "date_format(day, 'yyyy/MM') AS month"))


@pytest.mark.parametrize("matches", [2])
def test_batches_contain_each_joined_row_exactly_once(spark, work, lines, matches):
    lookup_df = spark.range(matches).selectExpr("1L AS kind", "id AS charge")
    slices = Slices(lines, "day").in_batches(work, month="month")
    batches = slices.batches(slices.fan_out(slices.arrange(lines), lookup_df, "kind"))
    assert len(batches) == MAX_BATCHES
    assert collect_sorted(reduce(DataFrame.union, batches)) == collect_sorted(
        lookup(lines, lookup_df, "kind")
    )


def test_batches_push_down_filters_and_do_not_read_released_table(
    spark, work, lines, settings, capsys
):
    settings({"spark.sql.maxMetadataStringLength": "5000"})
    lookup_df = work.store(spark.range(7).selectExpr("id AS kind", "id AS charge"))
    files = [Path(urlparse(file).path) for file in lookup_df.inputFiles()]
    slices = Slices(lines, "day").in_batches(work, month="month")
    batches = slices.batches(slices.lookup(slices.arrange(lines), lookup_df, "kind"))
    slices.release(lookup_df)
    assert files and not any(file.exists() for file in files)
    assert sum(batch.filter("charge = kind").count() for batch in batches) == 500
    batches[-1].explain()
    _, line_scan, lookup_scan = capsys.readouterr().out.split("PushedFilters")
    assert (
        "GreaterThanOrEqual(month," in line_scan
        and "GreaterThanOrEqual(_slice," in lookup_scan
    )


def test_batches_are_committed_atomically(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    assert collect_sorted(table.replace([spark.range(2), spark.range(2, 3)])) == [
        (0,),
        (1,),
        (2,),
    ]
    failing_df = spark.range(1).filter("isnull(raise_error(concat('power cut ', id)))")
    with pytest.raises(Exception, match="power cut"):
        table.replace([spark.range(9), failing_df])
    reopened = Table(spark, str(tmp_path))
    assert (reopened.version, reopened.read().count()) == (1, 3)
