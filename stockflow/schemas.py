"""Declared table specs: column types plus the rules each table promises.

A spec is the single source of truth used by the loaders (declared schemas, no
inference) and by the integrity operators (not-null, length, value-list, check,
key, uniqueness, reference and JSON rules).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

ID = T.LongType()
INT = T.IntegerType()
LONG = T.LongType()
STR = T.StringType()
MONEY = T.DecimalType(10, 2)
BOOL = T.BooleanType()
TS = T.TimestampNTZType()

# Declared value lists of the three enumerated columns, in declaration order.
MOVEMENT_TYPES = ("purchase", "sale", "return", "adjustment", "transfer_in", "transfer_out")
MOVEMENT_STATUSES = ("pending", "completed", "cancelled")
TRANSFER_STATUSES = ("pending", "in_transit", "completed", "cancelled")

# Movement types that add stock and those that remove it (the stock guard inspects the latter).
INBOUND_TYPES = ("purchase", "return", "transfer_in")
OUTBOUND_TYPES = ("sale", "adjustment", "transfer_out")

# Marker for a timestamp column whose default is the time of the insert.
NOW = "now"

# Free-text columns hold at most this many UTF-8 bytes.
TEXT_MAX_BYTES = 65535


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[tuple[str, T.DataType], ...]
    key: tuple[str, ...]
    not_null: tuple[str, ...] = ()
    max_chars: dict[str, int] = field(default_factory=dict)
    text_columns: tuple[str, ...] = ()
    enums: dict[str, tuple[str, ...]] = field(default_factory=dict)
    positive: tuple[str, ...] = ()
    min_chars: dict[str, int] = field(default_factory=dict)
    unique: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    json_columns: tuple[str, ...] = ()
    # Declared defaults of columns an insert may omit; NOW stands for the insert time.
    defaults: dict[str, object] = field(default_factory=dict)

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(n, t, True) for n, t in self.columns])

    @property
    def column_names(self) -> list[str]:
        return [n for n, _ in self.columns]

    @property
    def required(self) -> tuple[str, ...]:
        """Key columns first, then the other not-null columns, without repeats."""
        out = list(self.key)
        out += [c for c in self.not_null if c not in out]
        return tuple(out)


def _fk(column: str, parent: str, parent_column: str | None = None) -> ForeignKey:
    return ForeignKey(column, parent, parent_column or column)


STOCK_MOVEMENTS = TableSpec(
    "stock_movements",
    (("movement_id", ID), ("product_id", ID), ("warehouse_id", ID), ("quantity", INT),
     ("unit_price", MONEY), ("movement_type", STR), ("movement_status", STR),
     ("movement_date", TS), ("reference_id", STR), ("notes", STR), ("created_by", ID)),
    key=("movement_id",),
    not_null=("product_id", "warehouse_id", "quantity", "unit_price", "movement_type",
              "movement_status", "created_by"),
    max_chars={"reference_id": 100},
    text_columns=("notes",),
    enums={"movement_type": MOVEMENT_TYPES, "movement_status": MOVEMENT_STATUSES},
    positive=("quantity",),
    foreign_keys=(_fk("product_id", "products"), _fk("warehouse_id", "warehouses"),
                  _fk("created_by", "users", "user_id")),
    defaults={"unit_price": "0.00", "movement_status": "completed", "movement_date": NOW},
)

STOCK_TRANSFERS = TableSpec(
    "stock_transfers",
    (("transfer_id", ID), ("product_id", ID), ("from_warehouse_id", ID), ("to_warehouse_id", ID),
     ("quantity", INT), ("transfer_date", TS), ("transfer_status", STR), ("reference_id", STR),
     ("notes", STR), ("created_by", ID)),
    key=("transfer_id",),
    not_null=("product_id", "from_warehouse_id", "to_warehouse_id", "quantity", "transfer_status",
              "created_by"),
    max_chars={"reference_id": 100},
    text_columns=("notes",),
    enums={"transfer_status": TRANSFER_STATUSES},
    positive=("quantity",),
    foreign_keys=(_fk("product_id", "products"),
                  _fk("from_warehouse_id", "warehouses", "warehouse_id"),
                  _fk("to_warehouse_id", "warehouses", "warehouse_id"),
                  _fk("created_by", "users", "user_id")),
    defaults={"transfer_status": "pending", "transfer_date": NOW},
)

STOCK_LEVELS = TableSpec(
    "stock_levels",
    (("product_id", ID), ("warehouse_id", ID), ("quantity", LONG), ("last_updated", TS)),
    key=("product_id", "warehouse_id"),
    not_null=("quantity",),
    foreign_keys=(_fk("product_id", "products"), _fk("warehouse_id", "warehouses")),
    defaults={"quantity": 0, "last_updated": NOW},
)

PRODUCTS = TableSpec(
    "products",
    (("product_id", ID), ("name", STR), ("sku", STR), ("description", STR), ("category_id", ID),
     ("brand_id", ID), ("unit_price", MONEY), ("reorder_level", INT), ("created_at", TS),
     ("updated_at", TS)),
    key=("product_id",),
    not_null=("name", "sku", "unit_price", "reorder_level"),
    max_chars={"name": 100, "sku": 50},
    text_columns=("description",),
    unique=("sku",),
    foreign_keys=(_fk("category_id", "categories"),),
    defaults={"unit_price": "0.00", "reorder_level": 5, "created_at": NOW, "updated_at": NOW},
)

WAREHOUSES = TableSpec(
    "warehouses",
    (("warehouse_id", ID), ("name", STR), ("location", STR), ("created_at", TS), ("updated_at", TS)),
    key=("warehouse_id",),
    not_null=("name", "location"),
    max_chars={"name": 100, "location": 200},
    defaults={"created_at": NOW, "updated_at": NOW},
)

CATEGORIES = TableSpec(
    "categories",
    (("category_id", ID), ("name", STR), ("parent_id", ID), ("description", STR),
     ("is_delete", BOOL), ("created_at", TS), ("updated_at", TS)),
    key=("category_id",),
    not_null=("name",),
    max_chars={"name": 100},
    text_columns=("description",),
    unique=("name",),
    foreign_keys=(_fk("parent_id", "categories", "category_id"),),
    defaults={"is_delete": False, "created_at": NOW, "updated_at": NOW},
)

CATEGORY_KEYWORDS = TableSpec(
    "category_keywords",
    (("keyword_id", ID), ("category_id", ID), ("keyword", STR)),
    key=("keyword_id",),
    max_chars={"keyword": 50},
    foreign_keys=(_fk("category_id", "categories"),),
)

USERS = TableSpec(
    "users",
    (("user_id", ID), ("usermail", STR), ("userpassword", STR), ("user_fullname", STR),
     ("user_phone", STR), ("user_address", STR), ("user_roleid", ID), ("last_login", TS),
     ("is_active", BOOL), ("is_deleted", BOOL), ("created_at", TS), ("updated_at", TS)),
    key=("user_id",),
    not_null=("usermail", "userpassword", "user_fullname", "user_phone", "user_roleid"),
    max_chars={"usermail": 255, "userpassword": 255, "user_fullname": 100, "user_phone": 15},
    text_columns=("user_address",),
    min_chars={"userpassword": 8},
    unique=("usermail",),
    foreign_keys=(_fk("user_roleid", "staff_roles", "role_id"),),
    defaults={"user_roleid": 1, "is_active": True, "is_deleted": False, "created_at": NOW, "updated_at": NOW},
)

STAFF_ROLES = TableSpec(
    "staff_roles",
    (("role_id", ID), ("role_name", STR), ("role_description", STR), ("is_active", BOOL),
     ("is_delete", BOOL), ("created_at", TS), ("updated_at", TS)),
    key=("role_id",),
    not_null=("role_name",),
    max_chars={"role_name": 50},
    text_columns=("role_description",),
    unique=("role_name",),
    defaults={"is_active": True, "is_delete": False, "created_at": NOW, "updated_at": NOW},
)

PERMISSIONS = TableSpec(
    "permissions",
    (("permission_id", ID), ("permission_name", STR), ("description", STR)),
    key=("permission_id",),
    not_null=("permission_name",),
    max_chars={"permission_name": 50},
    text_columns=("description",),
    unique=("permission_name",),
)

ROLE_PERMISSIONS = TableSpec(
    "role_permissions",
    (("role_id", ID), ("permission_id", ID)),
    key=("role_id", "permission_id"),
    foreign_keys=(_fk("role_id", "staff_roles"), _fk("permission_id", "permissions")),
)

AUDIT_LOG = TableSpec(
    "audit_log",
    (("audit_id", ID), ("user_id", ID), ("action_type", STR), ("table_name", STR),
     ("record_id", ID), ("action_timestamp", TS), ("old_values", STR), ("new_values", STR)),
    key=("audit_id",),
    not_null=("user_id", "action_type", "table_name", "record_id"),
    max_chars={"action_type": 50, "table_name": 50},
    text_columns=("old_values", "new_values"),
    foreign_keys=(_fk("user_id", "users"),),
    json_columns=("old_values", "new_values"),
    defaults={"action_timestamp": NOW},
)

TABLES: dict[str, TableSpec] = {
    s.name: s
    for s in (STOCK_MOVEMENTS, STOCK_TRANSFERS, STOCK_LEVELS, PRODUCTS, WAREHOUSES, CATEGORIES,
              CATEGORY_KEYWORDS, USERS, STAFF_ROLES, PERMISSIONS, ROLE_PERMISSIONS, AUDIT_LOG)
}

# Tables of the online shop; their rules are not part of the nightly integrity report.
SHOP_TABLES: dict[str, TableSpec] = {
    s.name: s
    for s in (
        TableSpec("product_feedback", (
            ("feedback_id", ID), ("kind", STR), ("product_id", ID), ("customer_id", ID),
            ("review_text", STR), ("rating", INT), ("created_at", TS), ("updated_at", TS)),
            key=("feedback_id",)),
        TableSpec("product_links", (
            ("link_id", ID), ("kind", STR), ("product_id", ID), ("code_id", ID), ("image_url", STR),
            ("created_at", TS), ("updated_at", TS)), key=("link_id",)),
        TableSpec("shop_codes", (
            ("code_id", ID), ("kind", STR), ("name", STR), ("description", STR), ("authority_id", ID),
            ("authority_read", BOOL), ("authority_write", BOOL), ("authority_update", BOOL),
            ("authority_delete", BOOL), ("created_at", TS), ("updated_at", TS)), key=("code_id",)),
        TableSpec("shop_customers", (
            ("customer_id", ID), ("customer_mail", STR), ("customer_name", STR),
            ("customer_password", STR), ("is_active", BOOL), ("role_id", ID), ("created_at", TS),
            ("updated_at", TS)), key=("customer_id",)),
    )
}
