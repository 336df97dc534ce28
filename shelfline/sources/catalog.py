"""Catalog tables partitioned by country, with per-partition overwrites."""

from __future__ import annotations

from collections.abc import Collection
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Table property that marks a table as owned by this library and safe to overwrite.
_OWNER_PROPERTY = "written_by"
_OWNER = "shelfline"
# Partition name that the catalog uses for null values.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def to_sql_literal(value: str | None) -> str:
    """Format ``value`` as a SQL literal, for clauses that do not support parameter markers."""
    return (
        "NULL"
        if value is None
        else "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    )


class CatalogTable:
    """The Parquet table ``name`` in the session catalog, partitioned by its ``country`` column."""

    def __init__(
        self, spark: SparkSession, name: str, country: str = "country"
    ) -> None:
        self.spark = spark
        self.name = name
        self.country = country

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def create(self, schema: StructType, extra_clauses: str = "") -> None:
        """Create the table, adding any ``extra_clauses`` to the DDL. The catalog lists the country column last."""
        self.spark.sql(
            f"""CREATE TABLE {self.name} ({schema.toNullable().toDDL()}) USING parquet
            OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY ({self.country}) {extra_clauses}
            TBLPROPERTIES ({_OWNER_PROPERTY} = '{_OWNER}')"""
        )

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def countries(self) -> set[str | None]:
        """Return the countries that have a partition, using only catalog metadata."""
        partitions = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        codes = (unquote(partition.partition("=")[2]) for (partition,) in partitions)
        return {None if code == _NULL_PARTITION else code for code in codes}

    def replace(
        self,
        df: DataFrame,
        countries: Collection[str] | None = None,
        *,
        compact: bool = True,
    ) -> None:
        """Overwrite the partitions for ``countries`` (default: all) with ``df``, creating the table if needed.

        Other countries' files are untouched, and a failed write preserves the existing rows. A country
        in scope with no rows in ``df`` is truncated. ``compact`` adds a shuffle to even out file
        sizes. Raises ``FileExistsError`` if the table exists but was not created by this library.
        """
        if not self.exists():
            self.create(df.schema)
        if (_OWNER_PROPERTY, _OWNER) not in self.spark.sql(
            f"SHOW TBLPROPERTIES {self.name}"
        ).collect():
            raise FileExistsError(f"{self.name} was not written as this table")
        existing_countries = self.countries()
        target_df = self.read()
        observation = Observation()
        df = df.select(*target_df.columns)
        df = df.hint("rebalance", self.country) if compact else df
        if not (
            countries_to_replace := (
                existing_countries
                if countries is None
                else existing_countries & set(countries)
            )
        ):
            df.write.insertInto(self.name, overwrite=True)
            return
        # Null and the empty string map to the same partition.
        codes_metric = F.collect_set(F.coalesce(self.country, F.lit(""))).alias("codes")
        df.observe(observation, codes_metric).write.insertInto(
            self.name, overwrite=True
        )
        written_countries = observation.get.get("codes", [])
        data_columns = ", ".join(target_df.drop(self.country).columns)
        for code in countries_to_replace:
            if (code or "") not in written_countries:
                self.spark.sql(
                    f"""INSERT OVERWRITE {self.name} PARTITION ({self.country} = {to_sql_literal(code)}) ({data_columns})
                    SELECT {", ".join(["NULL"] * (len(target_df.columns) - 1))} LIMIT 0"""
                )
