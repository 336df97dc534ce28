"""Column expressions for SKU keys, flags and text cleaning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder for missing values in the feeds and exported snapshots.
NULL_TOKEN = "n.a."

# The characters that spreadsheets reject: C0 controls other than tab, line feed and carriage return.
CONTROL_CHARACTERS = r"[\x00-\x08\x0B\x0C\x0E-\x1F]"


def sku_key() -> Column:
    """Build the SKU key ``<itemid>_<modelid>``; null if either part is null."""
    return F.concat(
        F.col("itemid").cast("string"), F.lit("_"), F.col("modelid").cast("string")
    )


def item_id(sku_id: str | Column) -> Column:
    """Extract the item ID from a SKU key; null for bundles and other keys that do not start with one."""
    return F.regexp_extract(sku_id, r"\A([0-9]+)(?:_|\z)", 1).try_cast("bigint")


def decode_utf8(data: Column) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD instead of failing the job."""
    return F.make_valid_utf8(data.cast("string"))


def null_if_missing(text: Column) -> Column:
    """Replace empty strings and ``NULL_TOKEN`` with null."""
    return F.when(~text.isin("", NULL_TOKEN), text)


def strip_control_characters(text: str | Column) -> Column:
    return F.regexp_replace(text, CONTROL_CHARACTERS, "")


def y_or_n(condition: Column) -> Column:
    return F.when(condition, "y").otherwise("n")


def yes_or_no(condition: Column) -> Column:
    return F.when(condition, "yes").otherwise("no")
