"""Grouping and join keys.

A SKU is identified by ``sku_id`` and ``country``. The id comes first because Spark sorts on a prefix
of the first key, and the low-cardinality country code would leave almost all prefixes tied.
"""

SKU = ["sku_id", "country"]
SKU_DAY = [*SKU, "grass_date"]
SKU_AS_OF = [*SKU, "as_of"]
SUPPLIER = ["supplier_id", "country"]
REQUEST = ["pr_id", "country"]
ORDER_LINE = ["order_id", "sku_id"]
