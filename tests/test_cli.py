from datetime import date

from pyspark.sql import functions as F

from martwright.cli import main
from martwright.incremental.archive import archive_table
from martwright.jobs import discover_batch_jobs
from martwright.sources.tables import Table
from martwright.streaming.demand import category_demand
from tests.builders import line, listing, collect_sorted, write_table


def test_list_prints_all_batch_jobs(capsys):
    main(["list"])
    job_names = [row.split()[0] for row in capsys.readouterr().out.splitlines()]
    assert job_names == list(discover_batch_jobs())


def test_run_uses_as_of_date_and_saves_result(spark, small_tables, tmp_path):
    cli_args = [
        "--source",
        small_tables,
        "--output",
        str(tmp_path),
        "--as-of",
        "2019-01-01",
    ]
    main(["run", "daily_shipments_in_transit", *cli_args, "--save"])
    saved_df = Table(spark, f"{tmp_path}/results/daily_shipments_in_transit").read()
    assert saved_df.agg(F.max("report_date")).first()[0] == date(2018, 12, 31)


def test_incremental_job_resumes_from_output_directory(spark, small_tables, tmp_path):
    cli_args = [
        "run",
        "closed_month_archive",
        "--source",
        small_tables,
        "--output",
        str(tmp_path),
    ]
    main([*cli_args, "--as-of", "2018-12-01", "--previous", "2018-11-01"])
    main([*cli_args, "--as-of", "2019-01-01"])
    closed_months_df = (
        archive_table(spark, str(tmp_path)).read().select("order_month", "closed_on")
    )
    assert collect_sorted(closed_months_df.distinct()) == [
        ("2018-10", date(2018, 11, 1)),
        ("2018-11", date(2018, 12, 1)),
        ("2018-12", date(2019, 1, 1)),
    ]


def test_load_reports_row_count(spark, tmp_path, capsys):
    (tmp_path / "day.jsonl").write_text('{"commission_id":"c1"}\n')
    main(
        [
            "load",
            "commissions",
            "--files",
            f"{tmp_path}/day.jsonl",
            "--output",
            str(tmp_path),
        ]
    )
    assert "loaded rows: 1" in capsys.readouterr().out


def test_stream_processes_landing_directory(spark, extract_of, tmp_path):
    source = extract_of(listings=[listing("rice", "Staples")])
    write_table(
        tmp_path / "order_lines" / "first.parquet", "order_lines", [line("a", "o", 500)]
    )
    cli_args = ["--source", source, "--output", str(tmp_path), "--as-of", "2021-02-01"]
    main(["stream", "category_demand", "--landing", str(tmp_path), *cli_args])
    demand_df = category_demand(spark, str(tmp_path))
    assert collect_sorted(demand_df) == [(date(2020, 6, 10), "Staples", 1, 1, 500)]
