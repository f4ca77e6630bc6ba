"""Declared schemas of the raw feeds.

Reading with a declared schema skips inference, fixes the column types the
rules rely on, and lets a missing optional column read as null.
"""

from pyspark.sql import types as T

S, L, I, D, B = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.BooleanType()
TS, DT = T.TimestampNTZType(), T.DateType()
MONEY = T.DecimalType(18, 2)


def _schema(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS = {
    "pos_lines": _schema(("line_id", L), ("receipt_id", S), ("store_code", S), ("sku", S),
                         ("sold_at", TS), ("units", L), ("revenue", MONEY), ("cost", MONEY),
                         ("promoted", B), ("channel", S), ("note", S), ("loaded_at", TS)),
    "products": _schema(("sku", S), ("product", S), ("category", S), ("product_group", S),
                        ("brand", S), ("size_ml", I), ("variant", S), ("unit_cost", D),
                        ("list_price", D), ("lead_days", I), ("updated_at", TS)),
    "stores": _schema(("store_code", S), ("store_name", S), ("region_name", S),
                      ("store_format", S), ("dc_code", S), ("selling_m2", L),
                      ("opened_on", DT), ("closed_on", DT)),
    "shelf_space": _schema(("store_code", S), ("product_group", S), ("shelf_metres", D),
                           ("valid_from", DT)),
    "store_stock": _schema(("store_code", S), ("sku", S), ("counted_at", TS), ("on_hand", L)),
    "promotions": _schema(("promo_id", L), ("sku", S), ("store_code", S), ("starts_on", DT),
                          ("ends_on", DT), ("promo_price", D), ("mechanic", S)),
    "stock_snapshots": _schema(("record_id", L), ("system", S), ("sku", S), ("warehouse", S),
                               ("ts", TS), ("units", L), ("status", S), ("received_at", TS)),
    "stock_movements": _schema(("movement_id", L), ("sku", S), ("warehouse", S), ("ts", TS),
                               ("kind", S), ("units", L), ("ref", S), ("note", S)),
    "purchase_orders": _schema(("order_id", L), ("version", L), ("updated_at", TS), ("ref", S), ("sku", S),
                               ("warehouse", S), ("ordered_on", DT), ("due_on", DT), ("units", L), ("state", S)),
    "cluster_baselines": _schema(("cluster", S), ("measure", S), ("baseline", D), ("valid_from", DT)),
    "code_map": _schema(("system", S), ("field", S), ("source_code", S), ("code", S)),
    "exception_updates": _schema(("exception_id", L), ("seq", L), ("updated_at", TS), ("sku", S),
                                 ("warehouse", S), ("exc_type", S), ("state", S),
                                 ("opened_on", DT), ("closed_on", DT), ("value", D),
                                 ("root_cause", S), ("action", S), ("note", S)),
    "clearance_requests": _schema(("request_id", L), ("sku", S), ("submitted_at", TS),
                                  ("objective", S), ("stock", S), ("unit_cost", S), ("price", S),
                                  ("discount_pct", S), ("clearance_pct", S), ("platform_pct", S),
                                  ("partner_pct", S), ("write_off_pct", S),
                                  ("fulfilment_cost", S), ("holding_cost", S),
                                  ("period_months", S)),
}
