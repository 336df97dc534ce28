"""Declared schemas for all source tables. Schemas are never inferred from the data."""

SOURCE_SCHEMAS = {
    "daily_stock": """
        sku_id string, grass_date date, grass_region string, contract_type string, category string,
        shopid bigint, sales double, real_sales string, flash_sales double, be_stock double,
        l30d_forecast double, loaded_at timestamp""",
    "warehouse_daily": """
        sku_id string, grass_date date, grass_region string, cogs double, color string,
        stock_on_hand double""",
    "sourcing_daily": """
        sku_id string, grass_date date, grass_region string, sourcing_status int, supplier_id bigint,
        supplier_name string, avg_lead_time double, stddev_lead_time double, merchandiser string,
        item_name string, model_name string""",
    "item_profile": """
        itemid bigint, modelid bigint, grass_region string, is_b2c int, shop_name binary,
        item_price double, main_cat bigint, brand string""",
    "category_map": "catid bigint, country string, cat_cluster string",
    "supplier_master": "supplier_id bigint, country string, purchase_type string",
    "supplier_skus": "sku_id string, supplier_id bigint, ctime bigint",
    "flash_sale_stock": "itemid bigint, modelid bigint, grass_region string, stock double, start_time bigint",
    "purchase_requests": """
        id bigint, request_id string, country string, status int, status_text string, ctime bigint""",
    "request_lines": "pr_id bigint, sku_id string, reason string, quantity int, sourcing_status int",
    "purchase_orders": """
        order_id string, request_id string, status int, ctime bigint,
        sku_lines array<struct<sku_id: string, confirmed_quantity: int>>""",
    "receipt_lines": "inbound_id string, order_id string, sku_id string, inbound_time bigint, quantity int",
}
