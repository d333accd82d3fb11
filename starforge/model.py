"""The music store's operational schema and the rules the warehouse jobs apply.

Source tables, declared widths and NOT NULL columns follow the store's DDL.
Cleansing, staging and loading rules are plain data here, so the operators stay
generic and another source model can be passed in their place.
"""

from __future__ import annotations

from .spec import ColumnSpec as C
from .spec import ForeignKey as FK
from .spec import TableSpec

ARTIST = TableSpec("artist", (C("artist_id", "long"), C("name", "string", 120)), ("artist_id",))
ALBUM = TableSpec(
    "album",
    (C("album_id", "long"), C("title", "string", 160, True), C("artist_id", "long", None, True)),
    ("album_id",),
    (FK("artist_id", "artist", "artist_id"),),
)
GENRE = TableSpec("genre", (C("genre_id", "long"), C("name", "string", 120)), ("genre_id",))
MEDIA_TYPE = TableSpec(
    "media_type", (C("media_type_id", "long"), C("name", "string", 120)), ("media_type_id",)
)
TRACK = TableSpec(
    "track",
    (
        C("track_id", "long"),
        C("name", "string", 200, True),
        C("album_id", "long"),
        C("media_type_id", "long", None, True),
        C("genre_id", "long"),
        C("composer", "string", 220),
        C("milliseconds", "int", None, True),
        C("bytes", "int"),
        C("unit_price", "money", None, True),
    ),
    ("track_id",),
    (
        FK("album_id", "album", "album_id"),
        FK("media_type_id", "media_type", "media_type_id"),
        FK("genre_id", "genre", "genre_id"),
    ),
)
_CONTACT = (
    C("address", "string", 70),
    C("city", "string", 40),
    C("state", "string", 40),
    C("country", "string", 40),
    C("postal_code", "string", 10),
    C("phone", "string", 24),
    C("fax", "string", 24),
)
EMPLOYEE = TableSpec(
    "employee",
    (
        C("employee_id", "long"),
        C("last_name", "string", 20, True),
        C("first_name", "string", 20, True),
        C("title", "string", 30),
        C("reports_to", "long"),
        C("birth_date", "ts"),
        C("hire_date", "ts"),
        *_CONTACT,
        C("email", "string", 60),
    ),
    ("employee_id",),
    (FK("reports_to", "employee", "employee_id"),),
)
STORE_CUSTOMER = TableSpec(
    "store_customer",
    (
        C("customer_id", "long"),
        C("first_name", "string", 40, True),
        C("last_name", "string", 20, True),
        C("company", "string", 80),
        *_CONTACT,
        C("email", "string", 60, True),
        C("support_rep_id", "long"),
    ),
    ("customer_id",),
    (FK("support_rep_id", "employee", "employee_id"),),
)
INVOICE = TableSpec(
    "invoice",
    (
        C("invoice_id", "long"),
        C("customer_id", "long", None, True),
        C("invoice_date", "ts", None, True),
        C("billing_address", "string", 70),
        C("billing_city", "string", 40),
        C("billing_state", "string", 40),
        C("billing_country", "string", 40),
        C("billing_postal_code", "string", 10),
        C("total", "money", None, True),
    ),
    ("invoice_id",),
    (FK("customer_id", "store_customer", "customer_id"),),
)
INVOICE_LINE = TableSpec(
    "invoice_line",
    (
        C("invoice_line_id", "long"),
        C("invoice_id", "long", None, True),
        C("track_id", "long", None, True),
        C("unit_price", "money", None, True),
        C("quantity", "int", None, True),
    ),
    ("invoice_line_id",),
    (FK("invoice_id", "invoice", "invoice_id"), FK("track_id", "track", "track_id")),
)
PLAYLIST = TableSpec("playlist", (C("playlist_id", "long"), C("name", "string", 120)), ("playlist_id",))
PLAYLIST_TRACK = TableSpec(
    "playlist_track",
    (C("playlist_id", "long"), C("track_id", "long")),
    ("playlist_id", "track_id"),
    (FK("playlist_id", "playlist", "playlist_id"), FK("track_id", "track", "track_id")),
)

SOURCE_TABLES: dict[str, TableSpec] = {
    t.name: t
    for t in (
        ARTIST, ALBUM, GENRE, MEDIA_TYPE, TRACK, EMPLOYEE,
        STORE_CUSTOMER, INVOICE, INVOICE_LINE, PLAYLIST, PLAYLIST_TRACK,
    )
}

# Tables in the order the cleansing pass treats them: every parent before its children.
PARENTS_FIRST = [
    "artist", "genre", "media_type", "employee", "playlist",
    "album", "store_customer", "track", "invoice", "invoice_line", "playlist_track",
]

# The nine tables the warehouse is loaded from; the playlist tables are not loaded.
LOADED_TABLES = [
    "artist", "album", "genre", "media_type", "track",
    "employee", "store_customer", "invoice", "invoice_line",
]

# Required text columns that the cleansing pass fills with a placeholder.
FILL_TEXT = {
    "album": ["title"],
    "store_customer": ["first_name", "last_name", "email"],
    "employee": ["last_name", "first_name"],
    "track": ["name"],
}
FILL_PLACEHOLDER = "Unknown"

# Columns whose surrounding spaces the cleansing pass strips.
TRIM_COLUMNS = {
    "store_customer": [
        "first_name", "last_name", "address", "city", "state", "country",
        "phone", "fax", "email", "company",
    ],
    "employee": [
        "first_name", "last_name", "address", "city", "state", "country",
        "phone", "fax", "email", "title",
    ],
    "track": ["name", "composer"],
}

# Range rules: (table, column, operator, bound). A row breaks a rule only when it is false.
RANGE_RULES = [
    ("track", "milliseconds", ">", 0),
    ("track", "unit_price", ">=", 0),
    ("invoice", "total", ">=", 0),
    ("invoice_line", "quantity", ">", 0),
    ("invoice_line", "unit_price", ">=", 0),
]

# Columns the sign audit checks for values below zero.
SIGNED_COLUMNS = {
    "invoice_line": ["unit_price", "quantity"],
    "invoice": ["total"],
    "track": ["unit_price", "milliseconds", "bytes"],
}

# Date columns the audit compares with the audit time.
DATE_COLUMNS = {"invoice": ["invoice_date"], "employee": ["birth_date", "hire_date"]}

# Country spellings mapped to one standard value each (variant -> standard).
COUNTRY_MAP = {
    "United States": "USA",
    "US": "USA",
    "USA": "USA",
    "United Kingdom": "UK",
    "GB": "UK",
    "UK": "UK",
}

# Tables whose records entered twice under different ids are merged by the repair job.
MERGE_TABLES = ["artist", "genre", "media_type", "playlist"]

# Default audit and run time of the repair and audit jobs.
DEFAULT_AS_OF = "2026-01-01 00:00:00"

# Staging rules: title-cased and e-mail columns per staged table.
STAGE_TITLE = {
    "artist": ["name"],
    "album": ["title"],
    "genre": ["name"],
    "media_type": ["name"],
    "track": ["name", "composer"],
    "employee": ["last_name", "first_name", "title", "address", "city", "state", "country"],
    "store_customer": ["first_name", "last_name", "company", "address", "city", "state", "country"],
    "invoice": ["billing_address", "billing_city", "billing_state", "billing_country"],
    "invoice_line": [],
}
STAGE_EMAIL = {"employee": ["email"], "store_customer": ["email"]}


def referencing_columns(specs: dict[str, TableSpec] | None = None) -> list[tuple[str, str, str, str]]:
    """Every reference as (child table, child column, parent table, parent column)."""
    specs = specs or SOURCE_TABLES
    out = []
    for t in specs.values():
        for fk in t.foreign_keys:
            out.append((t.name, fk.column, fk.parent, fk.parent_column))
    return out
