"""Jobs that ingest and validate the raw CSV exports."""

from pyspark.sql import DataFrame, SparkSession

from staycast.operators import exports
from staycast.session import cached
from staycast.sources.tables import read_table
from staycast.sources.workspace import Workspace


def load_booking_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the CSV exports into a typed bookings table and quarantine the lines that cannot be parsed.

    Overwrites two tables in ``output_dir``: ``bookings``, which downstream jobs can read, and ``rejected_lines``,
    which records the rejection reason for each line. Returns the bookings.
    """
    lines = read_table(spark, data_dir, "booking_lines")
    return load_lines(lines, Workspace.open(spark, output_dir, "load_booking_files"))


def load_lines(lines: DataFrame, workspace: Workspace) -> DataFrame:
    """Like ``load_booking_files``, but for any DataFrame of raw lines, such as one from ``read_export_lines``."""
    with cached(exports.parse_bookings(lines)) as parsed_df:
        workspace.write_table("rejected_lines", exports.rejected_lines(parsed_df))
        return workspace.write_table(
            "bookings.parquet", exports.get_accepted_rows(parsed_df)
        )


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each export's header against the booking schema, and count the nonconforming lines."""
    return exports.build_header_report(read_table(spark, data_dir, "booking_lines"))


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each export column's type, and count the values that a numeric cast would lose."""
    return exports.infer_field_types(read_table(spark, data_dir, "booking_lines"))
