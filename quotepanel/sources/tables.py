"""Declared-schema scans of the input tables.

Each table is one Parquet dataset ``<source_dir>/<name>.parquet``.  The file
schema is compared with the declared one before reading, so a type change in
the feed fails the job instead of being coerced or read as nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotepanel import schemas


class SchemaMismatch(ValueError):
    """The stored table does not carry the declared columns and types."""


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def check_schema(found, declared, what: str) -> None:
    have = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif have[field.name] != field.dataType:
            problems.append(f"{field.name} is {have[field.name].simpleString()}, "
                            f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))


def read_table(spark: SparkSession, source_dir: str, name: str, verify: bool = True) -> DataFrame:
    """Scan one input table with its declared schema."""
    declared = schemas.INPUT_TABLES[name]
    path = table_path(source_dir, name)
    if verify:
        check_schema(spark.read.parquet(path).schema, declared, path)
    return spark.read.schema(declared).parquet(path)


def instruments(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "instruments")


def candles(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "candles")


def loads(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "loads")


def job_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "job_runs")
