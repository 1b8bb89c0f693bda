"""Readers for landing files: raw source system exports, with one directory per table.

App events are JSON Lines and the other tables are CSV with a header, all in UTF-8. In CSV, quotes are
escaped by doubling, quoted fields may contain line breaks, an empty field is null and `""` is an empty string.
Multiline CSV is not splittable, so large tables should be exported as many files.
Any file may be gzip-compressed and named `*.gz`, which also makes JSON Lines non-splittable.

An unparseable record fails the job, since it indicates a corrupt export. Rows that only contain
a malformed date or number are loaded and handled by validation.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelworks.sources.folders import Folder
from funnelworks.sources.schemas import APP_EVENTS, RAW_TABLES, InputError, TableSpec

CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    # Defaults to the NUL character, which would then be dropped from quoted fields.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_landing(spark: SparkSession, landing_dir: str) -> dict[TableSpec, DataFrame]:
    """Read the six raw tables. Raise `InputError` if a directory or required column is missing."""
    missing_tables = [
        spec.name
        for spec in RAW_TABLES
        if not Folder(spark, f"{landing_dir}/{spec.name}").exists()
    ]
    if missing_tables:
        raise InputError(f"{landing_dir} has no folder for {', '.join(missing_tables)}")
    return {
        spec: (_read_json_lines if spec is APP_EVENTS else _read_csv)(
            spark, f"{landing_dir}/{spec.name}", spec
        )
        for spec in RAW_TABLES
    }


def _read_csv(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    options = {
        **CSV_OPTIONS,
        "multiLine": True,
        "mode": "FAILFAST",
        # Validate each file's header instead of relying on column position.
        "enforceSchema": False,
        # Use a random null sentinel because the default, an empty string, is a valid value in this data.
        "nullValue": uuid.uuid4().hex,
    }
    header = spark.read.options(**options).csv(path).columns
    _require_columns(spec, header)
    schema = ", ".join(
        f"`{column}` {spec.columns.get(column, 'string')}" for column in header
    )
    return spark.read.options(**options).schema(schema).csv(path).select(*spec.columns)


def _read_json_lines(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    # Records may omit null fields, so a column is missing only if no record contains it.
    # Each scan stops at the first match, which is usually the first line.
    keys_df = (
        spark.read.text(path).select(F.json_object_keys("value").alias("keys")).dropna()
    )
    seen_columns: set[str] = set()
    while unseen_columns := [
        column for column in spec.columns if column not in seen_columns
    ]:
        record = keys_df.filter(F.arrays_overlap("keys", F.lit(unseen_columns))).first()
        if record is None:
            break
        seen_columns.update(record["keys"])
    if seen_columns or not keys_df.isEmpty():
        _require_columns(spec, seen_columns)
    return spark.read.schema(spec.ddl).option("mode", "FAILFAST").json(path)


def _require_columns(spec: TableSpec, columns: Collection[str]) -> None:
    missing_columns = [column for column in spec.columns if column not in columns]
    if missing_columns:
        raise InputError(f"the files of {spec.name} lack {', '.join(missing_columns)}")
