"""Source schema check: compare each source's columns with what staging reads."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from retail_mart.sources.tables import EXPECTED_COLUMNS, SOURCE_FILES, read_source

REPORT_SCHEMA = T.StructType([
    T.StructField("table", T.StringType()),
    T.StructField("column", T.StringType()),
    T.StructField("expected_type", T.StringType()),
    T.StructField("found_type", T.StringType()),
    T.StructField("outcome", T.StringType()),
])


class SourceSchemaError(RuntimeError):
    """A source lacks a column staging reads, or has it with another type."""


def compare_schema(table: str, schema: T.StructType) -> list[tuple]:
    """Rows ``(table, column, expected_type, found_type, outcome)`` for source ``table`` (logical name).

    The report names the source by its file name (``shop_orders`` for the orders source).

    Names compare exactly; unexpected columns are reported as ``extra`` and allowed.
    """
    found = {f.name: f.dataType.simpleString() for f in schema.fields}
    expected = dict(EXPECTED_COLUMNS[table])
    label = SOURCE_FILES[table]
    rows = []
    for column, want in EXPECTED_COLUMNS[table]:
        have = found.get(column)
        outcome = "missing" if have is None else ("ok" if have == want else "type_mismatch")
        rows.append((label, column, want, have, outcome))
    for column, have in found.items():
        if column not in expected:
            rows.append((label, column, None, have, "extra"))
    return rows


def require_sources(spark: SparkSession, root: str, tables: Iterable[str]) -> None:
    """Raise ``SourceSchemaError`` if a source that a job is about to read lacks a column staging reads or has it mistyped."""
    _raise_on_misfits(row for table in tables for row in compare_schema(table, read_source(spark, root, table).schema))


def source_schema_report(spark: SparkSession, root: str) -> DataFrame:
    """The schema check for all seven sources. Reads only Parquet footers, never rows."""
    rows = []
    for table in EXPECTED_COLUMNS:
        rows.extend(compare_schema(table, read_source(spark, root, table).schema))
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def assert_sources_match(report: DataFrame) -> None:
    """Raise ``SourceSchemaError`` when any outcome is ``missing`` or ``type_mismatch``."""
    _raise_on_misfits(report.where("outcome IN ('missing', 'type_mismatch')").collect())


def _raise_on_misfits(rows: Iterable[tuple]) -> None:
    bad = [f"{table}.{column} ({outcome})" for table, column, _, _, outcome in rows if outcome in ("missing", "type_mismatch")]
    if bad:
        raise SourceSchemaError(f"source schema check failed: {', '.join(bad)}")
