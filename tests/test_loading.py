import pytest

from staycast import cli
from staycast.jobs.loading import load_booking_files
from staycast.session import session_settings
from staycast.sources.export_files import read_export_lines


def test_rejected_lines_are_stored_with_reason(spark, hostile_dir, workspace):
    accepted_count = load_booking_files(spark, hostile_dir, workspace.root).count()

    rejected_rows = workspace.read_table("rejected_lines").collect()
    reasons = {(row.file_name, row.line_text): row.reason for row in rejected_rows}
    assert reasons["quotes.csv", '4,1,"never closed'] == "broken_quoting"
    assert reasons["quotes.csv", "8,1"] == "wrong_field_count"
    assert reasons["quotes.csv", "x,1,"] == "unreadable_bookingid"
    assert reasons["collision.csv", "1,2,3,4,5"] == "repeated_header_name"
    assert reasons["broken_header.csv", "1,2"] == "broken_header"
    lines_df = spark.read.parquet(f"{hostile_dir}/booking_lines.parquet")
    assert (
        accepted_count + len(rejected_rows)
        == lines_df.count() - lines_df.select("file_name").distinct().count()
    )


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    for file_name, line_count in (("long.csv", 3000), ("short.csv", 2)):
        (tmp_path / file_name).write_text(
            "".join(f"{line_no}\n" for line_no in range(1, line_count + 1))
        )

    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        lines = read_export_lines(spark, tmp_path).collect()

    assert len(lines) == 3002
    assert all(line.line_no == int(line.line_text) for line in lines)


def test_cli_load_output_is_readable_by_downstream_jobs(spark, tmp_path):
    # Synthetic export file.
    (tmp_path / "export.csv").write_text(
        "BookingID,WeekendStays,WeekdayStays\n1,2,3\nbad line\n"
    )
    tables_dir = str(tmp_path / "tables")
    result_dir = str(tmp_path / "result")

    with session_settings(spark, {"spark.sql.session.timeZone": "UTC"}):
        cli.main(["load", str(tmp_path / "export.csv"), "--output", tables_dir])
        cli.main(
            [
                "run",
                "prepare_features",
                "--data",
                tables_dir,
                "--output",
                tables_dir,
                "--result",
                result_dir,
            ]
        )

    assert spark.read.parquet(result_dir).select(
        "bookingid", "totalstaydays"
    ).collect() == [(1, 5)]
