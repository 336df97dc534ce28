"""Access to the twelve source tables, from a Parquet folder or a catalog database."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field, replace
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfline.sources.folders import Folder
from shelfline.sources.footers import read_max_by_partition
from shelfline.sources.layouts import SchemaMismatchError, conform_to_schema
from shelfline.sources.schemas import SOURCE_SCHEMAS
from shelfline.sources.splits import read_in_small_splits
from shelfline.sources.stored import create_empty_df

log = logging.getLogger(__name__)

# A table name override for a source, or a mapping from country code to table name.
Route = str | Mapping[str, str]

# Fields of Spark's ``_metadata`` column that describe a row's source file.
FILE_METADATA_COLUMNS = ("file_path", "file_size", "file_modification_time")

# The tables with one row per SKU and day.
DAILY_FEEDS = ("daily_stock", "warehouse_daily", "sourcing_daily")


def find_country_column(columns: Collection[str]) -> str | None:
    """Return the name of the country code column, or None if there is none."""
    return next(
        (
            name
            for name in ("grass_region", "country")
            if name in map(str.lower, columns)
        ),
        None,
    )


def normalise_source(df: DataFrame) -> DataFrame:
    """Rename ``grass_region`` to ``country`` and replace NaN with null.

    Spark orders NaN above every number, so an unknown stock level left as NaN would count as ample cover.
    """

    def build_select_expr(name: str, data_type: str) -> str:
        if name == "grass_region":
            return "grass_region AS country"
        return f"nanvl({name}, NULL) AS {name}" if data_type == "double" else name

    return df.selectExpr(
        *(build_select_expr(name, data_type) for name, data_type in df.dtypes)
    )


@dataclass(frozen=True)
class SourceTables:
    """Source tables by name: ``tables["daily_stock"]`` returns a typed, normalised and lazily read DataFrame."""

    spark: SparkSession
    _store: _FolderStore | _CatalogStore
    countries: tuple[str, ...] | None = None
    _conditions: Mapping[str, Column] = field(default_factory=dict)

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str, routes: Mapping[str, Route] | None = None
    ) -> SourceTables:
        """Read tables from ``<folder>/<name>.parquet``, each a single file or a partitioned directory.

        See :meth:`from_catalog` for ``routes``. Only routed tables may differ from their declared schema.
        """
        return cls(spark, _FolderStore(spark, folder, _validate_routes(routes)))

    @classmethod
    def from_catalog(
        cls,
        spark: SparkSession,
        database: str,
        routes: Mapping[str, Route] | None = None,
    ) -> SourceTables:
        """Read tables from a catalog database, using the source names unless ``routes`` overrides them.

        A route is either another table name or, for a source sharded by country, one table per country:
        ``{"flash_sale_stock": {"ID": "flash_sales_id", "TH": "flash_sales_th"}}``. Each table is
        conformed to the declared schema separately, by :func:`shelfline.sources.layouts.conform_to_schema`.
        """
        return cls(spark, _CatalogStore(spark, database, _validate_routes(routes)))

    def __getitem__(self, name: str) -> DataFrame:
        return normalise_source(self.raw(name))

    def raw(self, name: str) -> DataFrame:
        """Return the table in its declared schema, without normalising column names or values."""
        return self._read(name)

    def with_files(self, name: str) -> DataFrame:
        """Return the normalised table with ``FILE_METADATA_COLUMNS`` added. Spark does not support this for views."""
        return normalise_source(
            self._read(
                name, *(f"_metadata.{column}" for column in FILE_METADATA_COLUMNS)
            )
        )

    def restricted(self, name: str, condition: Column) -> SourceTables:
        """Return a copy in which the raw rows of table ``name`` are filtered by ``condition``."""
        combined_condition = (
            self._conditions[name] & condition
            if name in self._conditions
            else condition
        )
        return replace(self, _conditions={**self._conditions, name: combined_condition})

    def of_countries(self, countries: Collection[str]) -> SourceTables:
        """Return a copy that excludes rows, partitions and regional tables known to belong to other countries.

        Request lines, orders, receipts and supplier links declare no country column. They are also filtered
        if they are stored with one, as written by :func:`shelfline.jobs.catalog.store_sources`.
        """
        selected_countries = (
            code for code in dict.fromkeys(countries) if self._covers(code)
        )
        return replace(self, countries=tuple(selected_countries))

    def has_countries(self, name: str) -> bool:
        """Return whether the stored table identifies each row's country, so :meth:`of_countries` can filter it."""
        route = self._store.routes.get(name, name)
        return (
            not isinstance(route, str)
            or find_country_column(self._store.stored(name, route).columns) is not None
        )

    def latest_dates(self, name: str) -> DataFrame:
        """Return the ``latest_date`` for each ``country`` in a daily feed.

        For a Parquet feed partitioned by country, this uses footer statistics instead of scanning rows.
        """
        if (footer_dates_df := self._latest_dates_in_footers(name)) is not None:
            try:
                date_structs = [
                    F.struct(*map(F.lit, row))
                    for row in footer_dates_df.collect()
                    if self._covers(row.grass_region)
                ]
            except (Py4JJavaError, PySparkException):
                log.warning(
                    "the footers of %s do not all hold statistics; reading its dates instead",
                    name,
                )
            else:
                return self.spark.tvf.inline(
                    F.array(*date_structs).cast(
                        "array<struct<country: string, latest_date: date>>"
                    )
                )
        return (
            self[name].groupBy("country").agg(F.max("grass_date").alias("latest_date"))
        )

    def check_schema(self, name: str) -> None:
        """Raise :class:`SchemaMismatchError` unless every declared column is stored with its declared type."""
        route = self._store.routes.get(name, name)
        df = (
            self._store.open(route)
            if isinstance(route, str)
            else self._regional(name, route)
        )
        actual_types = {column.lower(): data_type for column, data_type in df.dtypes}
        mismatches = [
            f"{column.name} should be {column.dataType.simpleString()} but is {actual_types.get(column.name, 'missing')}"
            for column in _declared(name)
            if actual_types.get(column.name) != column.dataType.simpleString()
        ]
        if mismatches:
            raise SchemaMismatchError(f"{name}: {'; '.join(mismatches)}")

    def _covers(self, country: str) -> bool:
        return self.countries is None or country in self.countries

    def _read(self, name: str, *metadata_columns: str) -> DataFrame:
        route = self._store.routes.get(name, name)

        def read(session: SparkSession) -> DataFrame:
            tables = replace(
                self, spark=session, _store=replace(self._store, spark=session)
            )
            return (tables._single if isinstance(route, str) else tables._regional)(
                name, route, *metadata_columns
            )

        df = (
            read_in_small_splits(self.spark, read)
            if name in DAILY_FEEDS
            else read(self.spark)
        )
        return df.filter(self._conditions[name]) if name in self._conditions else df

    def _single(self, name: str, table: str, *metadata_columns: str) -> DataFrame:
        def filter_by_country(df: DataFrame) -> DataFrame:
            country_column = self.countries is not None and find_country_column(
                df.columns
            )
            return (
                df.filter(F.col(country_column).isin(*self.countries))
                if country_column
                else df
            )

        df = self._store.read(name, table, filter_by_country)
        return df.select("*", *metadata_columns) if metadata_columns else df

    def _regional(
        self, name: str, tables_by_country: Mapping[str, str], *metadata_columns: str
    ) -> DataFrame:
        """Union the selected countries' tables. Each row's country comes from the route, overriding any stored value."""
        declared_schema = _declared(name)
        country_column = find_country_column(declared_schema.names) or "country"
        regional_schema = StructType(
            [column for column in declared_schema if column.name != country_column]
        )
        regional_dfs = [
            conform_to_schema(self._store.open(table), regional_schema, table)
            .withColumn(country_column, F.lit(code))
            .select(*declared_schema.names, *metadata_columns)
            for code, table in tables_by_country.items()
            if self._covers(code)
        ]
        return (
            reduce(DataFrame.union, regional_dfs)
            if regional_dfs
            else create_empty_df(self.spark, declared_schema)
        )

    def _latest_dates_in_footers(self, name: str) -> DataFrame | None:
        route = self._store.routes.get(name, name)
        if (
            name in self._conditions
            or not isinstance(route, str)
            or not (path := self._store.parquet_folder(route))
        ):
            return None
        return read_max_by_partition(
            Folder(self.spark, path), SOURCE_SCHEMAS[name], "grass_region", "grass_date"
        )


@dataclass(frozen=True)
class _FolderStore:
    spark: SparkSession
    folder: str
    routes: Mapping[str, Route]

    def parquet_folder(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def open(self, table: str) -> DataFrame:
        return self.spark.read.parquet(self.parquet_folder(table))

    def stored(self, name: str, table: str) -> DataFrame:
        if name in self.routes:
            return self.open(table)
        return self.spark.read.schema(SOURCE_SCHEMAS[name]).parquet(
            self.parquet_folder(table)
        )

    def read(
        self, name: str, table: str, filter_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        df = filter_fn(self.stored(name, table))
        return (
            conform_to_schema(df, _declared(name), table) if name in self.routes else df
        )


@dataclass(frozen=True)
class _CatalogStore:
    spark: SparkSession
    database: str
    routes: Mapping[str, Route]

    def parquet_folder(self, table: str) -> str | None:
        """Return the location of a managed Parquet table, else None. External tables can have partitions anywhere."""
        describe_rows = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {self.database}.{table}"
        ).collect()
        details = {row.col_name: row.data_type for row in describe_rows}
        return (
            details["Location"]
            if (details.get("Type"), details.get("Provider")) == ("MANAGED", "parquet")
            else None
        )

    def open(self, table: str) -> DataFrame:
        return self.spark.table(f"{self.database}.{table}")

    def stored(self, name: str, table: str) -> DataFrame:
        return self.open(table)

    def read(
        self, name: str, table: str, filter_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        return conform_to_schema(filter_fn(self.open(table)), _declared(name), table)


def build_regional_route(pattern: str, countries: Collection[str]) -> dict[str, str]:
    """Map each country to a table name by formatting ``pattern`` with ``{code}`` or its lowercase form ``{country}``."""
    return {code: pattern.format(code=code, country=code.lower()) for code in countries}


def _validate_routes(routes: Mapping[str, Route] | None) -> Mapping[str, Route]:
    if unknown := (routes or {}).keys() - SOURCE_SCHEMAS.keys():
        raise ValueError(f"no such source tables: {', '.join(sorted(unknown))}")
    return routes or {}


def _declared(name: str) -> StructType:
    return StructType.fromDDL(SOURCE_SCHEMAS[name])
