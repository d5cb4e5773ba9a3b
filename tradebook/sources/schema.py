"""Declared layout of the trading book: column types, required columns, length limits and keys.

Everything an integrity job or a reader needs to know about a table lives here, as plain data,
so that the checks, the loader and the writers share one definition.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L = T.LongType()
_I = T.IntegerType()
_S = T.StringType()
_D = T.DateType()
_TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


PERSON_FIELDS = _struct(
    ("last_name", _S),
    ("first_name", _S),
    ("patronymic", _S),
    ("date_of_birth", _D),
    ("passport_series", _S),
    ("passport_id", _S),
    ("home_address", _S),
    ("phone_number", _S),
)

COMPANY_FIELDS = _struct(
    ("company_name", _S),
    ("company_address", _S),
    ("phone_number", _S),
    ("license_id", _S),
    ("bank_details", _S),
    ("category", _S),
)

SCHEMAS: dict[str, T.StructType] = {
    "customers": _struct(("id", _L), ("customers_type", _S)),
    "persons": _struct(("id", _L), *[(f.name, f.dataType) for f in PERSON_FIELDS.fields], ("edited", _TS)),
    "companies": _struct(("id", _L), *[(f.name, f.dataType) for f in COMPANY_FIELDS.fields], ("edited", _TS)),
    "customers_groups": _struct(("id", _L), ("group_name", _S)),
    "customers_in_customers_group": _struct(("customer_id", _L), ("group_id", _L)),
    "products": _struct(
        ("id", _L),
        ("product_name", _S),
        ("vendor_code", _I),
        ("certificate_number", _I),
        ("packaging", _S),
        ("manufacturer", _S),
        ("storage_quantity", _I),
    ),
    "price_lists": _struct(("id", _L), ("group_id", _L), ("creation_date", _D), ("category", _S)),
    "products_in_price_lists": _struct(
        ("id", _L), ("price_list_id", _L), ("product_id", _L), ("product_price", T.DecimalType(10, 4))
    ),
    "payment_documents": _struct(
        ("id", _L), ("document_type", _S), ("payment_date", _TS), ("payment_amount", T.DecimalType(9, 2))
    ),
    "invoices": _struct(
        ("id", _L),
        ("customer_id", _L),
        ("document_id", _L),
        ("price_number", _L),
        ("issue_date", _TS),
        ("payment_date", _TS),
        ("export_time", _TS),
        ("invoice_status", _S),
    ),
    "deals": _struct(("id", _L), ("invoice_id", _L), ("product_in_price_id", _L), ("quantity", _I)),
    "registration_requests": _struct(
        ("request_seq", _L),
        ("requested_at", _TS),
        ("kind", _S),
        ("person", PERSON_FIELDS),
        ("company", COMPANY_FIELDS),
    ),
    "sale_requests": _struct(("id", _L), ("customer_id", _L), ("product_id", _L), ("quantity", _I)),
    "goods_receipts": _struct(
        ("id", _L),
        ("received_at", _TS),
        ("vendor_code", _I),
        ("quantity", _I),
        ("product_name", _S),
        ("certificate_number", _I),
        ("packaging", _S),
        ("manufacturer", _S),
    ),
}

# The eleven tables of the book proper; requests and receipts are input batches, not book state.
BOOK_TABLES: tuple[str, ...] = (
    "customers",
    "persons",
    "companies",
    "customers_groups",
    "customers_in_customers_group",
    "products",
    "price_lists",
    "products_in_price_lists",
    "payment_documents",
    "invoices",
    "deals",
)

# Columns that may hold NULL; every other book column is declared NOT NULL.
NULLABLE: dict[str, tuple[str, ...]] = {
    "persons": ("edited",),
    "companies": ("edited",),
    "payment_documents": ("payment_date",),
    "invoices": ("payment_date", "export_time"),
}

# Declared maximum string lengths, in characters.
MAX_LENGTHS: dict[str, dict[str, int]] = {
    "customers": {"customers_type": 16},
    "persons": {
        "last_name": 30,
        "first_name": 30,
        "patronymic": 30,
        "passport_series": 5,
        "passport_id": 6,
        "home_address": 60,
        "phone_number": 16,
    },
    "companies": {
        "company_name": 40,
        "company_address": 40,
        "phone_number": 16,
        "license_id": 20,
        "bank_details": 40,
        "category": 30,
    },
    "customers_groups": {"group_name": 40},
    "products": {"product_name": 40, "packaging": 18, "manufacturer": 40},
    "price_lists": {"category": 40},
    "payment_documents": {"document_type": 30},
    "invoices": {"invoice_status": 30},
}

# The money type of a price holds four decimals between these bounds.
MONEY_MIN = "-214748.3648"
MONEY_MAX = "214748.3647"
MONEY_RANGES: dict[str, dict[str, tuple[str, str]]] = {
    "products_in_price_lists": {"product_price": (MONEY_MIN, MONEY_MAX)},
}

# Tables whose id is an identity column, seed 1 and step 1.
IDENTITY_TABLES: tuple[str, ...] = (
    "customers",
    "customers_groups",
    "products",
    "price_lists",
    "products_in_price_lists",
    "payment_documents",
    "invoices",
    "deals",
)
IDENTITY_SEED = 1
IDENTITY_STEP = 1

# Primary and unique keys: (table, key columns, row filter as SQL or None).
UNIQUE_KEYS: tuple[tuple[str, tuple[str, ...], str | None], ...] = (
    *((t, ("id",), None) for t in BOOK_TABLES if t != "customers_in_customers_group"),
    ("customers_in_customers_group", ("customer_id", "group_id"), None),
    ("persons", ("passport_series", "passport_id"), "edited IS NULL"),
    ("companies", ("company_name", "license_id"), None),
    ("customers_groups", ("group_name",), None),
)

# Foreign keys: (child table, child column, parent table, parent column). All cascade on delete.
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("persons", "id", "customers", "id"),
    ("companies", "id", "customers", "id"),
    ("customers_in_customers_group", "customer_id", "customers", "id"),
    ("customers_in_customers_group", "group_id", "customers_groups", "id"),
    ("price_lists", "group_id", "customers_groups", "id"),
    ("products_in_price_lists", "price_list_id", "price_lists", "id"),
    ("products_in_price_lists", "product_id", "products", "id"),
    ("invoices", "customer_id", "customers", "id"),
    ("invoices", "document_id", "payment_documents", "id"),
    ("deals", "invoice_id", "invoices", "id"),
    ("deals", "product_in_price_id", "products_in_price_lists", "id"),
)

# Book tables ordered so that every table comes after the tables its foreign keys name.
PARENTS_FIRST: tuple[str, ...] = (
    "customers",
    "customers_groups",
    "products",
    "payment_documents",
    "persons",
    "companies",
    "customers_in_customers_group",
    "price_lists",
    "products_in_price_lists",
    "invoices",
    "deals",
)

# Display labels for listing each table, in column order.
DISPLAY_LABELS: dict[str, tuple[str, ...]] = {
    "customers": ("Identifier", "Customer type"),
    "persons": (
        "Identifier", "Last name", "First name", "Patronymic", "Date of birth", "Passport series",
        "Passport number", "Home address", "Phone number", "Date changed",
    ),
    "companies": (
        "Identifier", "Company name", "Company address", "Phone number", "Licence number", "Bank details",
        "Category", "Date changed",
    ),
    "customers_groups": ("Identifier", "Customer group name"),
    "customers_in_customers_group": ("Customer identifier", "Customer group identifier"),
    "products": (
        "Identifier", "Product name", "Vendor code", "Certificate number", "Packaging", "Manufacturer",
        "Quantity in stock",
    ),
    "price_lists": ("Identifier", "Customer group identifier", "Date created", "Category"),
    "products_in_price_lists": ("Identifier", "Price list identifier", "Product identifier", "Price"),
    "payment_documents": ("Identifier", "Document type", "Payment date", "Amount due"),
    "invoices": (
        "Identifier", "Customer identifier", "Payment document identifier", "Price list number", "Issue date",
        "Payment date", "Release time", "Status",
    ),
    "deals": ("Identifier", "Invoice identifier", "Price entry identifier", "Quantity"),
}

# Stored codes.
PERSON = "person"
COMPANY = "company"
CUSTOMER_TYPES = (PERSON, COMPANY)
PACKAGINGS = ("large", "small")
CASH = "cash"
BANK = "bank"
DOCUMENT_TYPES = (BANK, CASH)
ACTIVE = "active"
CANCELLED = "cancelled"
DEFAULT_PATRONYMIC = "unspecified"

# Whole-value formats, as anchored regular expressions over ASCII digits.
PASSPORT_SERIES_FORMAT = r"[0-9]{2} [0-9]{2}"
PASSPORT_ID_FORMAT = r"[0-9]{6}"
PHONE_FORMAT = r"\+7\([0-9]{3}\)[0-9]{3}-[0-9]{2}-[0-9]{2}"
# A licence is read as a number when, trimmed, it is an optional sign and digits.
LICENSE_NUMBER_FORMAT = r"[+-]?[0-9]+"
# ... and it is above zero when it has no minus sign and some digit other than 0.
POSITIVE_LICENSE_FORMAT = r"\+?0*[1-9][0-9]*"


def required_columns(table: str) -> list[str]:
    """Columns of a book table that are declared NOT NULL."""
    nullable = set(NULLABLE.get(table, ()))
    return [f.name for f in SCHEMAS[table].fields if f.name not in nullable]


def key_columns(table: str) -> tuple[str, ...]:
    """Columns that identify a row in violation reports."""
    if table == "customers_in_customers_group":
        return ("customer_id", "group_id")
    return (SCHEMAS[table].fields[0].name,)
