"""Explicit schemas of the raw tables and of the tables the jobs produce.

Raw tables are read with these schemas, never inferred, so a drifting source
fails at the scan instead of deep inside a job.  Column names of the raw
layer are the source names (Spanish in the document-store tables); every
derived table uses snake_case.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, D, L, I, B = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType(), T.BooleanType()
DATE, TS = T.DateType(), T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


PRODUCT_REF = _struct(("existenciaId", S), ("codigo", S))
STOCK_ENTRY = _struct(("almacen", S), ("existencia", L))

RAW_SCHEMAS: dict[str, T.StructType] = {
    "invoice_lines": _struct(
        ("articulo", S), ("cantidad", D), ("precio", D), ("total", D), ("factura", S),
        ("fecha", S), ("almacen", S), ("cliente", S), ("captured_at", TS),
    ),
    "existence_history": _struct(
        ("_id", S), ("fechaRegistro", S), ("productoReferencia", PRODUCT_REF),
        ("activo", B), ("almacenes", T.MapType(S, L)),
    ),
    "existence_snapshot": _struct(
        ("_id", S), ("codigo", S), ("activo", B), ("almacenes", T.ArrayType(STOCK_ENTRY)),
    ),
    "product_catalog": _struct(
        ("product_id", S), ("category_id", L), ("description", S), ("cost", D),
        ("buy_coin", I), ("sell_coin", I),
    ),
    "category_catalog": _struct(("category_id", L), ("parent_id", L), ("category", S)),
    "client_catalog": _struct(("client_id", S), ("city", S)),
    "storage_catalog": _struct(("storage_id", S), ("branch_id", S), ("branch", S)),
    "branch_states": _struct(("branch", S), ("state", S)),
    "rates_history": _struct(("date", DATE), ("exchange_rate", D)),
    "rates_extracted": _struct(("date", DATE), ("exchange_rate", D), ("fallback", S)),
    "forecast_rules": _struct(
        ("rule_id", S), ("flow_code", S), ("first_day", I), ("last_day", I), ("step", I), ("test", T.ArrayType(L)),
        ("weights", T.ArrayType(L)),
    ),
}

# Backup files of the earlier system.
BACKUP_SCHEMAS: dict[str, T.StructType] = {
    "legacy_categories": _struct(("idCategoria", L), ("idPadre", L), ("nombre", S)),
    "legacy_products": RAW_SCHEMAS["product_catalog"],
    "legacy_rates": _struct(("Date", DATE), ("Close", D)),
    "legacy_fetched_rates": _struct(("fetched_at", TS), ("exchange_rate", D)),
    "legacy_invoice_lines": RAW_SCHEMAS["invoice_lines"],
}
IMPORTED_COLUMNS = [
    "target", "category_id", "parent_id", "category", "product_id", "description", "cost", "buy_coin", "sell_coin",
    "date", "exchange_rate", "fallback", "articulo", "cantidad", "precio", "total", "factura", "fecha", "almacen",
    "cliente", "captured_at",
]
PURGED_SCHEMA = _struct(("_id", S))

# Documented column types of the raw tables, written as the table documentation
# writes them; required_columns_check compares the files against these.
DOCUMENTED_TYPES: dict[str, list[tuple[str, str]]] = {
    "invoice_lines": [
        ("articulo", "string"), ("cantidad", "double"), ("precio", "double"), ("total", "double"),
        ("factura", "string"), ("fecha", "string"), ("almacen", "string"), ("cliente", "string"),
        ("captured_at", "timestamp (UTC)"),
    ],
    "existence_history": [
        ("_id", "string"), ("fechaRegistro", "string"),
        ("productoReferencia", "struct<existenciaId string, codigo string>"),
        ("activo", "boolean"), ("almacenes", "map<string, bigint>"),
    ],
    "existence_snapshot": [
        ("_id", "string"), ("codigo", "string"), ("activo", "boolean"),
        ("almacenes", "array<struct<almacen string, existencia bigint>>"),
    ],
    "product_catalog": [
        ("product_id", "string"), ("category_id", "bigint"), ("description", "string"),
        ("cost", "double"), ("buy_coin", "int"), ("sell_coin", "int"),
    ],
    "category_catalog": [("category_id", "bigint"), ("parent_id", "bigint"), ("category", "string")],
    "client_catalog": [("client_id", "string"), ("city", "string")],
    "storage_catalog": [("storage_id", "string"), ("branch_id", "string"), ("branch", "string")],
    "branch_states": [("branch", "string"), ("state", "string")],
    "rates_history": [("date", "date"), ("exchange_rate", "double")],
    "rates_extracted": [("date", "date"), ("exchange_rate", "double"), ("fallback", "string")],
}

RAW_TABLES = list(DOCUMENTED_TYPES)

SALES_COLUMNS = [
    "product_id", "description", "quantity", "date", "total", "price", "cost",
    "client_id", "folio", "sale_storage_id",
]
SALES_KEY = ["folio", "product_id", "date", "client_id"]
SALES_MART_COLUMNS = SALES_COLUMNS + ["branch_id", "branch", "category"]
INVENTORY_COLUMNS = ["product_id", "date", "stock", "storage_id"]
INVENTORY_KEY = ["product_id", "date", "storage_id"]
INVENTORY_MART_COLUMNS = INVENTORY_COLUMNS + ["branch", "category"]
RATE_KEY = ["date"]

SALES_SCHEMA = _struct(
    ("product_id", S), ("description", S), ("quantity", I), ("date", DATE), ("total", D),
    ("price", D), ("cost", D), ("client_id", S), ("folio", S), ("sale_storage_id", S),
)
INVENTORY_SCHEMA = _struct(("product_id", S), ("date", DATE), ("stock", L), ("storage_id", S))
RATES_CLEAN_SCHEMA = _struct(("date", DATE), ("exchange_rate", D))


def documented_type(table: str, column: str) -> T.DataType:
    """Spark type that the documentation of ``table.column`` stands for."""
    for field in RAW_SCHEMAS[table].fields:
        if field.name == column:
            return field.dataType
    raise KeyError(f"{table}.{column} is not a documented column")

# Forecasts of each model per series and window, and the model chosen for each series.
MODEL_FORECASTS_SCHEMA = _struct(("window_start", DATE), ("branch", S), ("product_id", S), ("truth", D), ("previous_month", D),
                                 ("heuristic", D), ("arima", D))
SERIES_MODELS_SCHEMA = _struct(("branch", S), ("product_id", S), ("model", S), ("error", D), ("previous_month_error", D), ("next_units", D))
