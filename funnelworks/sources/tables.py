"""Load input tables from Parquet files or the Spark catalog."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from funnelworks.business import Business
from funnelworks.sources.schemas import RAW_TABLES, InputError, TableSpec


def table_path(data_dir: str, spec: TableSpec) -> str:
    return f"{data_dir}/{spec.name}.parquet"


class Tables:
    """The input tables and their business settings. Each table is loaded and schema-validated on first access."""

    def __init__(
        self,
        load_table: Callable[[TableSpec], DataFrame],
        business: Business = Business(),
    ) -> None:
        self.business = business
        self._open_table = load_table
        self._opened: dict[TableSpec, DataFrame] = {}

    @classmethod
    def from_folder(
        cls, spark: SparkSession, data_dir: str, business: Business | None = None
    ) -> Tables:
        """Load tables from `<data_dir>/<name>.parquet`, each a file or directory.

        `business` defaults to the settings in `data_dir`.
        """

        def load_table(spec: TableSpec) -> DataFrame:
            try:
                return spark.read.parquet(table_path(data_dir, spec))
            except AnalysisException as error:
                raise InputError(f"cannot read {spec.name}: {error}") from error

        return cls(load_table, business or Business.from_folder(spark, data_dir))

    @classmethod
    def from_catalog(
        cls,
        spark: SparkSession,
        name_overrides: Mapping[str, str] | None = None,
        business: Business = Business(),
    ) -> Tables:
        """Load tables or views from the session catalog. `name_overrides` maps spec names to catalog names."""
        return cls(
            lambda spec: spark.table((name_overrides or {}).get(spec.name, spec.name)),
            business,
        )

    def __getitem__(self, spec: TableSpec) -> DataFrame:
        if spec not in self._opened:
            self._opened[spec] = spec.conform(self._open_table(spec))
        return self._opened[spec]

    def replacing(self, overrides: Mapping[TableSpec, DataFrame]) -> Tables:
        """Return a copy with the tables in `overrides` replaced."""
        return Tables(
            lambda spec: overrides[spec] if spec in overrides else self[spec],
            self.business,
        )

    def known_before(self, cutoff_date: date) -> Tables:
        """Return a point-in-time view with raw tables filtered to rows that arrived before `cutoff_date`."""

        def load_as_of_cutoff(spec: TableSpec) -> DataFrame:
            return (
                self[spec].filter(spec.arrived_before(cutoff_date))
                if spec in RAW_TABLES
                else self[spec]
            )

        return Tables(load_as_of_cutoff, self.business)
