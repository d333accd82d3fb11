"""Reference SQL for the jobs, as DuckDB over the source extracts registered as views by table name.

Each constant states in plain SQL what one job returns; the tests compare the
job's output with it. Deduplication, surrogate keys and the star schema are
spelled out as common table expressions, which the warehouse queries share.
"""

from __future__ import annotations

# Keep one row per key: the smallest by the other columns, ascending, NULLs first.
DEDUPED = """
d_artist AS (SELECT artist_id, name FROM (SELECT *, row_number() OVER (PARTITION BY artist_id
    ORDER BY name NULLS FIRST) AS rn FROM artist) WHERE rn = 1),
d_album AS (SELECT album_id, title, artist_id FROM (SELECT *, row_number() OVER (PARTITION BY album_id
    ORDER BY title NULLS FIRST, artist_id NULLS FIRST) AS rn FROM album) WHERE rn = 1),
d_genre AS (SELECT genre_id, name FROM (SELECT *, row_number() OVER (PARTITION BY genre_id
    ORDER BY name NULLS FIRST) AS rn FROM genre) WHERE rn = 1),
d_media_type AS (SELECT media_type_id, name FROM (SELECT *, row_number() OVER (PARTITION BY media_type_id
    ORDER BY name NULLS FIRST) AS rn FROM media_type) WHERE rn = 1),
d_track AS (SELECT track_id, name, album_id, media_type_id, genre_id, composer, milliseconds, bytes, unit_price
    FROM (SELECT *, row_number() OVER (PARTITION BY track_id ORDER BY name NULLS FIRST, album_id NULLS FIRST,
    media_type_id NULLS FIRST, genre_id NULLS FIRST, composer NULLS FIRST, milliseconds NULLS FIRST,
    bytes NULLS FIRST, unit_price NULLS FIRST) AS rn FROM track) WHERE rn = 1),
d_employee AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY employee_id
    ORDER BY last_name NULLS FIRST, first_name NULLS FIRST, title NULLS FIRST, reports_to NULLS FIRST,
    birth_date NULLS FIRST, hire_date NULLS FIRST, address NULLS FIRST, city NULLS FIRST, state NULLS FIRST,
    country NULLS FIRST, postal_code NULLS FIRST, phone NULLS FIRST, fax NULLS FIRST, email NULLS FIRST) AS rn
    FROM employee) WHERE rn = 1),
d_customer AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY customer_id
    ORDER BY first_name NULLS FIRST, last_name NULLS FIRST, company NULLS FIRST, address NULLS FIRST,
    city NULLS FIRST, state NULLS FIRST, country NULLS FIRST, postal_code NULLS FIRST, phone NULLS FIRST,
    fax NULLS FIRST, email NULLS FIRST, support_rep_id NULLS FIRST) AS rn FROM store_customer) WHERE rn = 1),
d_invoice AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY invoice_id
    ORDER BY customer_id NULLS FIRST, invoice_date NULLS FIRST, billing_address NULLS FIRST,
    billing_city NULLS FIRST, billing_state NULLS FIRST, billing_country NULLS FIRST,
    billing_postal_code NULLS FIRST, total NULLS FIRST) AS rn FROM invoice) WHERE rn = 1),
d_line AS (SELECT invoice_line_id, invoice_id, track_id, unit_price, quantity FROM (SELECT *,
    row_number() OVER (PARTITION BY invoice_line_id ORDER BY invoice_id NULLS FIRST, track_id NULLS FIRST,
    unit_price NULLS FIRST, quantity NULLS FIRST) AS rn FROM invoice_line) WHERE rn = 1)
"""

# The star schema initial_load builds: dense keys in natural-key order, references resolved by left joins.
STAR = DEDUPED + """,
dim_artist AS (SELECT row_number() OVER (ORDER BY artist_id) AS artist_key, artist_id, name FROM d_artist),
dim_genre AS (SELECT row_number() OVER (ORDER BY genre_id) AS genre_key, genre_id, name FROM d_genre),
dim_media_type AS (SELECT row_number() OVER (ORDER BY media_type_id) AS media_type_key, media_type_id, name
    FROM d_media_type),
dim_employee AS (SELECT row_number() OVER (ORDER BY employee_id) AS employee_key, employee_id, first_name,
    last_name, title, reports_to, hire_date FROM d_employee),
dim_customer AS (SELECT row_number() OVER (ORDER BY customer_id) AS customer_key, customer_id, first_name,
    last_name, company, address, city, state, country, postal_code FROM d_customer),
dim_album AS (SELECT row_number() OVER (ORDER BY a.album_id) AS album_key, a.album_id, a.title, r.artist_key
    FROM d_album a LEFT JOIN dim_artist r ON a.artist_id = r.artist_id),
dim_track AS (SELECT row_number() OVER (ORDER BY t.track_id) AS track_key, t.track_id, t.name, al.album_key,
    m.media_type_key, g.genre_key, t.composer, t.milliseconds, t.bytes
    FROM d_track t LEFT JOIN dim_album al ON t.album_id = al.album_id
    LEFT JOIN dim_media_type m ON t.media_type_id = m.media_type_id
    LEFT JOIN dim_genre g ON t.genre_id = g.genre_id),
dim_date AS (SELECT row_number() OVER (ORDER BY d) AS date_key, d AS date, CAST(day(d) AS INTEGER) AS day,
    CAST(month(d) AS INTEGER) AS month, CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter
    FROM (SELECT DISTINCT CAST(invoice_date AS DATE) AS d FROM invoice WHERE invoice_date IS NOT NULL)),
extract AS (SELECT l.invoice_line_id, l.invoice_id, l.track_id, i.customer_id, i.invoice_date, l.quantity,
    l.unit_price, t.album_id, t.genre_id, t.media_type_id, c.support_rep_id
    FROM d_line l JOIN d_invoice i ON l.invoice_id = i.invoice_id JOIN d_track t ON l.track_id = t.track_id
    JOIN d_customer c ON i.customer_id = c.customer_id),
fact_sales AS (SELECT row_number() OVER (ORDER BY e.invoice_line_id) AS sales_key, e.invoice_line_id,
    dd.date_key, dc.customer_key, dt.track_key, da.album_key, dg.genre_key, dm.media_type_key, de.employee_key,
    e.quantity, e.unit_price, CAST(e.quantity * e.unit_price AS DECIMAL(10,2)) AS total_amount
    FROM extract e
    LEFT JOIN dim_date dd ON CAST(e.invoice_date AS DATE) = dd.date
    LEFT JOIN dim_customer dc ON e.customer_id = dc.customer_id
    LEFT JOIN dim_track dt ON e.track_id = dt.track_id
    LEFT JOIN dim_album da ON e.album_id = da.album_id
    LEFT JOIN dim_genre dg ON e.genre_id = dg.genre_id
    LEFT JOIN dim_media_type dm ON e.media_type_id = dm.media_type_id
    LEFT JOIN dim_employee de ON e.support_rep_id = de.employee_id),
star AS (SELECT f.sales_key, dd.date, dd.year, dd.quarter, dd.month, dd.day,
    dc.first_name AS customer_first_name, dc.last_name AS customer_last_name, dc.country,
    de.first_name AS employee_first_name, de.last_name AS employee_last_name, dt.name AS track_name,
    da.title AS album_title, ar.name AS artist_name, dg.name AS genre_name, dm.name AS media_type_name,
    f.quantity, f.unit_price, f.total_amount
    FROM fact_sales f
    LEFT JOIN dim_date dd ON f.date_key = dd.date_key
    LEFT JOIN dim_customer dc ON f.customer_key = dc.customer_key
    LEFT JOIN dim_employee de ON f.employee_key = de.employee_key
    LEFT JOIN dim_track dt ON f.track_key = dt.track_key
    LEFT JOIN dim_album da ON f.album_key = da.album_key
    LEFT JOIN dim_artist ar ON da.artist_key = ar.artist_key
    LEFT JOIN dim_genre dg ON f.genre_key = dg.genre_key
    LEFT JOIN dim_media_type dm ON f.media_type_key = dm.media_type_key
    WHERE f.album_key IS NOT NULL),
cube AS (SELECT year, quarter, month, day, genre_name, media_type_name, artist_name,
    CAST(SUM(total_amount) AS DECIMAL(20,2)) AS total_amount FROM star
    WHERE year IS NOT NULL AND quarter IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL
    AND genre_name IS NOT NULL AND media_type_name IS NOT NULL AND artist_name IS NOT NULL
    GROUP BY ALL),
spending AS (SELECT c.country AS region, COUNT(DISTINCT f.customer_key) AS number_of_customers,
    CAST(SUM(f.total_amount) AS DECIMAL(20,2)) AS total_spending,
    CAST(SUM(f.total_amount) AS DOUBLE) / COUNT(*) AS average_order_value
    FROM fact_sales f JOIN dim_customer c ON f.customer_key = c.customer_key GROUP BY c.country)
"""


def _with(ctes: str, body: str) -> str:
    return "WITH " + ctes.strip() + "\n" + body.strip()


READ_SOURCE_TABLES = """
SELECT 'artist' AS table_name, COUNT(*) AS row_count FROM artist UNION ALL
SELECT 'album', COUNT(*) FROM album UNION ALL SELECT 'genre', COUNT(*) FROM genre UNION ALL
SELECT 'media_type', COUNT(*) FROM media_type UNION ALL SELECT 'track', COUNT(*) FROM track UNION ALL
SELECT 'employee', COUNT(*) FROM employee UNION ALL SELECT 'store_customer', COUNT(*) FROM store_customer UNION ALL
SELECT 'invoice', COUNT(*) FROM invoice UNION ALL SELECT 'invoice_line', COUNT(*) FROM invoice_line UNION ALL
SELECT 'playlist', COUNT(*) FROM playlist UNION ALL SELECT 'playlist_track', COUNT(*) FROM playlist_track
"""

SAMPLE_ROWS = """
SELECT * FROM invoice_line ORDER BY invoice_line_id NULLS FIRST, invoice_id NULLS FIRST, track_id NULLS FIRST,
    unit_price NULLS FIRST, quantity NULLS FIRST LIMIT 5
"""

AUDIT_NULLS = """
SELECT 'artist' AS table_name, 'artist_id' AS column_name, COUNT(*) FILTER (WHERE artist_id IS NULL) AS null_count
    FROM artist
UNION ALL SELECT 'album', 'album_id', COUNT(*) FILTER (WHERE album_id IS NULL) FROM album
UNION ALL SELECT 'album', 'title', COUNT(*) FILTER (WHERE title IS NULL) FROM album
UNION ALL SELECT 'album', 'artist_id', COUNT(*) FILTER (WHERE artist_id IS NULL) FROM album
UNION ALL SELECT 'genre', 'genre_id', COUNT(*) FILTER (WHERE genre_id IS NULL) FROM genre
UNION ALL SELECT 'media_type', 'media_type_id', COUNT(*) FILTER (WHERE media_type_id IS NULL) FROM media_type
UNION ALL SELECT 'track', 'track_id', COUNT(*) FILTER (WHERE track_id IS NULL) FROM track
UNION ALL SELECT 'track', 'name', COUNT(*) FILTER (WHERE name IS NULL) FROM track
UNION ALL SELECT 'track', 'media_type_id', COUNT(*) FILTER (WHERE media_type_id IS NULL) FROM track
UNION ALL SELECT 'track', 'milliseconds', COUNT(*) FILTER (WHERE milliseconds IS NULL) FROM track
UNION ALL SELECT 'track', 'unit_price', COUNT(*) FILTER (WHERE unit_price IS NULL) FROM track
UNION ALL SELECT 'employee', 'employee_id', COUNT(*) FILTER (WHERE employee_id IS NULL) FROM employee
UNION ALL SELECT 'employee', 'last_name', COUNT(*) FILTER (WHERE last_name IS NULL) FROM employee
UNION ALL SELECT 'employee', 'first_name', COUNT(*) FILTER (WHERE first_name IS NULL) FROM employee
UNION ALL SELECT 'store_customer', 'customer_id', COUNT(*) FILTER (WHERE customer_id IS NULL) FROM store_customer
UNION ALL SELECT 'store_customer', 'first_name', COUNT(*) FILTER (WHERE first_name IS NULL) FROM store_customer
UNION ALL SELECT 'store_customer', 'last_name', COUNT(*) FILTER (WHERE last_name IS NULL) FROM store_customer
UNION ALL SELECT 'store_customer', 'email', COUNT(*) FILTER (WHERE email IS NULL) FROM store_customer
UNION ALL SELECT 'invoice', 'invoice_id', COUNT(*) FILTER (WHERE invoice_id IS NULL) FROM invoice
UNION ALL SELECT 'invoice', 'customer_id', COUNT(*) FILTER (WHERE customer_id IS NULL) FROM invoice
UNION ALL SELECT 'invoice', 'invoice_date', COUNT(*) FILTER (WHERE invoice_date IS NULL) FROM invoice
UNION ALL SELECT 'invoice', 'total', COUNT(*) FILTER (WHERE total IS NULL) FROM invoice
UNION ALL SELECT 'invoice_line', 'invoice_line_id', COUNT(*) FILTER (WHERE invoice_line_id IS NULL) FROM invoice_line
UNION ALL SELECT 'invoice_line', 'invoice_id', COUNT(*) FILTER (WHERE invoice_id IS NULL) FROM invoice_line
UNION ALL SELECT 'invoice_line', 'track_id', COUNT(*) FILTER (WHERE track_id IS NULL) FROM invoice_line
UNION ALL SELECT 'invoice_line', 'unit_price', COUNT(*) FILTER (WHERE unit_price IS NULL) FROM invoice_line
UNION ALL SELECT 'invoice_line', 'quantity', COUNT(*) FILTER (WHERE quantity IS NULL) FROM invoice_line
UNION ALL SELECT 'playlist', 'playlist_id', COUNT(*) FILTER (WHERE playlist_id IS NULL) FROM playlist
UNION ALL SELECT 'playlist_track', 'playlist_id', COUNT(*) FILTER (WHERE playlist_id IS NULL) FROM playlist_track
UNION ALL SELECT 'playlist_track', 'track_id', COUNT(*) FILTER (WHERE track_id IS NULL) FROM playlist_track
"""

_KEYS = [("artist", "artist_id"), ("album", "album_id"), ("genre", "genre_id"), ("media_type", "media_type_id"),
         ("track", "track_id"), ("employee", "employee_id"), ("store_customer", "customer_id"),
         ("invoice", "invoice_id"), ("invoice_line", "invoice_line_id"), ("playlist", "playlist_id")]

AUDIT_DUPLICATE_KEYS = "\nUNION ALL\n".join(
    [f"SELECT '{t}' AS table_name, CAST({k} AS VARCHAR) AS key_value, COUNT(*) AS occurrences FROM {t} "
     f"WHERE {k} IS NOT NULL GROUP BY {k} HAVING COUNT(*) > 1" for t, k in _KEYS]
    + ["SELECT 'playlist_track', CAST(playlist_id AS VARCHAR) || ',' || CAST(track_id AS VARCHAR), COUNT(*) "
       "FROM playlist_track WHERE playlist_id IS NOT NULL AND track_id IS NOT NULL "
       "GROUP BY playlist_id, track_id HAVING COUNT(*) > 1"])

_REFERENCES = [("album", "artist_id", "artist", "artist_id"), ("track", "album_id", "album", "album_id"),
               ("track", "media_type_id", "media_type", "media_type_id"), ("track", "genre_id", "genre", "genre_id"),
               ("employee", "reports_to", "employee", "employee_id"),
               ("store_customer", "support_rep_id", "employee", "employee_id"),
               ("invoice", "customer_id", "store_customer", "customer_id"),
               ("invoice_line", "invoice_id", "invoice", "invoice_id"),
               ("invoice_line", "track_id", "track", "track_id"),
               ("playlist_track", "playlist_id", "playlist", "playlist_id"),
               ("playlist_track", "track_id", "track", "track_id")]

AUDIT_FOREIGN_KEYS = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS table_name, '{col}' AS column_name, '{p}' AS parent_table, COUNT(*) AS orphans "
    f"FROM {c} x WHERE x.{col} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {p} y WHERE y.{pc} = x.{col})"
    for c, col, p, pc in _REFERENCES)

AUDIT_NEGATIVES = """
SELECT 'invoice_line' AS table_name, 'unit_price' AS column_name, COUNT(*) FILTER (WHERE unit_price < 0) AS negatives
    FROM invoice_line
UNION ALL SELECT 'invoice_line', 'quantity', COUNT(*) FILTER (WHERE quantity < 0) FROM invoice_line
UNION ALL SELECT 'invoice', 'total', COUNT(*) FILTER (WHERE total < 0) FROM invoice
UNION ALL SELECT 'track', 'unit_price', COUNT(*) FILTER (WHERE unit_price < 0) FROM track
UNION ALL SELECT 'track', 'milliseconds', COUNT(*) FILTER (WHERE milliseconds < 0) FROM track
UNION ALL SELECT 'track', 'bytes', COUNT(*) FILTER (WHERE bytes < 0) FROM track
"""

AUDIT_FUTURE_DATES = """
SELECT 'invoice' AS table_name, 'invoice_date' AS column_name,
    COUNT(*) FILTER (WHERE invoice_date > TIMESTAMP '2026-01-01 00:00:00') AS future_count FROM invoice
UNION ALL SELECT 'employee', 'birth_date', COUNT(*) FILTER (WHERE birth_date > TIMESTAMP '2026-01-01 00:00:00')
    FROM employee
UNION ALL SELECT 'employee', 'hire_date', COUNT(*) FILTER (WHERE hire_date > TIMESTAMP '2026-01-01 00:00:00')
    FROM employee
"""

_NON_KEY = {
    "artist": "name", "album": "title, artist_id", "genre": "name", "media_type": "name",
    "track": "name, album_id, media_type_id, genre_id, composer, milliseconds, bytes, unit_price",
    "employee": "last_name, first_name, title, reports_to, birth_date, hire_date, address, city, state, country, "
                "postal_code, phone, fax, email",
    "store_customer": "first_name, last_name, company, address, city, state, country, postal_code, phone, fax, "
                      "email, support_rep_id",
    "invoice": "customer_id, invoice_date, billing_address, billing_city, billing_state, billing_country, "
               "billing_postal_code, total",
    "invoice_line": "invoice_id, track_id, unit_price, quantity",
    "playlist": "name",
}

AUDIT_REDUNDANT_ROWS = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS redundant_groups, COALESCE(SUM(n), 0) AS redundant_rows FROM "
    f"(SELECT COUNT(*) AS n FROM {t} GROUP BY {cols} HAVING COUNT(*) > 1)" for t, cols in _NON_KEY.items())

_KEY_NAMES = " ".join(f"WHEN '{t}' THEN '{k}'" for t, k in _KEYS)

SOURCE_AUDIT_REPORT = f"""
SELECT table_name, 'nulls' AS check_name, column_name, CAST(NULL AS VARCHAR) AS detail, null_count AS violations
    FROM ({AUDIT_NULLS}) WHERE null_count > 0
UNION ALL SELECT table_name, 'duplicate_key',
    CASE table_name {_KEY_NAMES} ELSE 'playlist_id,track_id' END, key_value, occurrences
    FROM ({AUDIT_DUPLICATE_KEYS})
UNION ALL SELECT table_name, 'foreign_key', column_name, NULL, orphans FROM ({AUDIT_FOREIGN_KEYS}) WHERE orphans > 0
UNION ALL SELECT table_name, 'negative', column_name, NULL, negatives FROM ({AUDIT_NEGATIVES}) WHERE negatives > 0
UNION ALL SELECT table_name, 'future_date', column_name, NULL, future_count FROM ({AUDIT_FUTURE_DATES})
    WHERE future_count > 0
UNION ALL SELECT table_name, 'redundant', NULL, NULL, redundant_groups FROM ({AUDIT_REDUNDANT_ROWS})
    WHERE redundant_groups > 0
"""

VERIFY_REQUIRED = """
SELECT 'album' AS table_name, album_id AS row_id FROM album WHERE title IS NULL OR artist_id IS NULL
UNION ALL SELECT 'store_customer', customer_id FROM store_customer
    WHERE first_name IS NULL OR last_name IS NULL OR email IS NULL
UNION ALL SELECT 'employee', employee_id FROM employee WHERE last_name IS NULL OR first_name IS NULL
UNION ALL SELECT 'track', track_id FROM track WHERE name IS NULL OR media_type_id IS NULL
    OR COALESCE(milliseconds <= 0, FALSE) OR COALESCE(unit_price < 0, FALSE)
"""

VERIFY_ORPHANS = """
SELECT 'album' AS table_name, album_id AS id1, CAST(NULL AS BIGINT) AS id2 FROM album x
    WHERE x.artist_id IS NOT NULL AND x.artist_id NOT IN (SELECT artist_id FROM artist WHERE artist_id IS NOT NULL)
UNION ALL SELECT 'track', track_id, NULL FROM track x
    WHERE (x.album_id IS NOT NULL AND x.album_id NOT IN (SELECT album_id FROM album WHERE album_id IS NOT NULL))
    OR (x.media_type_id IS NOT NULL AND x.media_type_id NOT IN
        (SELECT media_type_id FROM media_type WHERE media_type_id IS NOT NULL))
    OR (x.genre_id IS NOT NULL AND x.genre_id NOT IN (SELECT genre_id FROM genre WHERE genre_id IS NOT NULL))
UNION ALL SELECT 'store_customer', customer_id, NULL FROM store_customer x
    WHERE x.support_rep_id IS NOT NULL
    AND x.support_rep_id NOT IN (SELECT employee_id FROM employee WHERE employee_id IS NOT NULL)
UNION ALL SELECT 'invoice', invoice_id, NULL FROM invoice x
    WHERE x.customer_id IS NOT NULL
    AND x.customer_id NOT IN (SELECT customer_id FROM store_customer WHERE customer_id IS NOT NULL)
UNION ALL SELECT 'invoice_line', invoice_line_id, NULL FROM invoice_line x
    WHERE (x.invoice_id IS NOT NULL AND x.invoice_id NOT IN (SELECT invoice_id FROM invoice WHERE invoice_id IS NOT NULL))
    OR (x.track_id IS NOT NULL AND x.track_id NOT IN (SELECT track_id FROM track WHERE track_id IS NOT NULL))
UNION ALL SELECT 'playlist_track', playlist_id, track_id FROM playlist_track x
    WHERE (x.playlist_id IS NOT NULL
           AND x.playlist_id NOT IN (SELECT playlist_id FROM playlist WHERE playlist_id IS NOT NULL))
    OR (x.track_id IS NOT NULL AND x.track_id NOT IN (SELECT track_id FROM track WHERE track_id IS NOT NULL))
"""

VERIFY_WHITESPACE = """
SELECT 'store_customer' AS table_name, customer_id AS row_id FROM store_customer
    WHERE first_name LIKE ' %' OR first_name LIKE '% '
UNION ALL SELECT 'employee', employee_id FROM employee WHERE last_name LIKE ' %' OR last_name LIKE '% '
UNION ALL SELECT 'track', track_id FROM track WHERE name LIKE ' %' OR name LIKE '% '
"""

VERIFY_RANGES = """
SELECT 'track' AS table_name, track_id AS row_id FROM track WHERE milliseconds <= 0 OR unit_price < 0
UNION ALL SELECT 'invoice', invoice_id FROM invoice WHERE total < 0
UNION ALL SELECT 'invoice_line', invoice_line_id FROM invoice_line WHERE quantity <= 0 OR unit_price < 0
"""

VERIFY_STANDARD_VALUES = """
SELECT DISTINCT country FROM store_customer WHERE country IN ('United States', 'US', 'United Kingdom', 'GB')
"""

_CHECK_GRID = ", ".join(
    [f"('duplicate_key', '{t}')" for t, _ in _KEYS] + ["('duplicate_key', 'playlist_track')"]
    + [f"('required', '{t}')" for t in ("album", "store_customer", "employee", "track")]
    + [f"('orphan', '{t}')" for t in ("album", "track", "store_customer", "invoice", "invoice_line",
                                      "playlist_track")]
    + [f"('whitespace', '{t}')" for t in ("store_customer", "employee", "track")]
    + [f"('range', '{t}')" for t in ("track", "invoice", "invoice_line")]
    + ["('country', 'store_customer')"])

CLEANSE_VERIFICATION = f"""
WITH grid(check_name, table_name) AS (VALUES {_CHECK_GRID}),
found AS (
    SELECT 'duplicate_key' AS check_name, table_name, COUNT(*) AS n FROM ({AUDIT_DUPLICATE_KEYS}) GROUP BY table_name
    UNION ALL SELECT 'required', table_name, COUNT(*) FROM ({VERIFY_REQUIRED}) GROUP BY table_name
    UNION ALL SELECT 'orphan', table_name, COUNT(*) FROM ({VERIFY_ORPHANS}) GROUP BY table_name
    UNION ALL SELECT 'whitespace', table_name, COUNT(*) FROM ({VERIFY_WHITESPACE}) GROUP BY table_name
    UNION ALL SELECT 'range', table_name, COUNT(*) FROM ({VERIFY_RANGES}) GROUP BY table_name
    UNION ALL SELECT 'country', 'store_customer', COUNT(*) FROM ({VERIFY_STANDARD_VALUES}))
SELECT g.check_name, g.table_name, COALESCE(f.n, 0) AS violations
FROM grid g LEFT JOIN found f ON g.check_name = f.check_name AND g.table_name = f.table_name
"""

STAGE_TABLES = """
SELECT 'artist' AS table_name, COUNT(*) AS row_count FROM artist UNION ALL
SELECT 'album', COUNT(*) FROM album UNION ALL SELECT 'genre', COUNT(*) FROM genre UNION ALL
SELECT 'media_type', COUNT(*) FROM media_type UNION ALL SELECT 'track', COUNT(*) FROM track UNION ALL
SELECT 'employee', COUNT(*) FROM employee UNION ALL SELECT 'store_customer', COUNT(*) FROM store_customer UNION ALL
SELECT 'invoice', COUNT(*) FROM invoice UNION ALL SELECT 'invoice_line', COUNT(*) FROM invoice_line
"""

# Characters that Python's str.strip() removes, listed one by one for the regular expression.
_WHITE = r"[\t\n\x0b\x0c\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

NORMALIZE_EMAIL = f"""
SELECT customer_id, email,
    CASE WHEN regexp_matches(e, '^[^@]+@[^@]+\\.[^@]') THEN e END AS normalized
FROM (SELECT customer_id, email, lower(regexp_replace(email, '^{_WHITE}+|{_WHITE}+$', '', 'g')) AS e
      FROM store_customer)
"""

DEDUPE_BY_KEY = _with(DEDUPED, "SELECT * FROM d_line")

FILL_REQUIRED = """
SELECT customer_id, COALESCE(first_name, 'Unknown') AS first_name, COALESCE(last_name, 'Unknown') AS last_name,
    company, address, city, state, country, postal_code, phone, fax, COALESCE(email, 'Unknown') AS email,
    support_rep_id FROM store_customer
"""

TRIM_STRINGS = """
SELECT track_id, trim(name, ' ') AS name, album_id, media_type_id, genre_id, trim(composer, ' ') AS composer,
    milliseconds, bytes, unit_price FROM track
"""

DROP_OUT_OF_RANGE = """
SELECT * FROM invoice_line WHERE COALESCE(quantity > 0, TRUE) AND COALESCE(unit_price >= 0, TRUE)
"""

STANDARDIZE_COUNTRIES = """
SELECT customer_id, first_name, last_name, company, address, city, state,
    CASE WHEN country IN ('United States', 'US', 'USA') THEN 'USA'
         WHEN country IN ('United Kingdom', 'GB', 'UK') THEN 'UK' ELSE country END AS country,
    postal_code, phone, fax, email, support_rep_id FROM store_customer
"""

_MERGE_CTES = DEDUPED + """,
m_artist AS (SELECT 'artist' AS table_name, x.artist_id AS old_id, g.keep_id FROM d_artist x
    JOIN (SELECT name, MIN(artist_id) AS keep_id FROM d_artist GROUP BY name) g ON x.name IS NOT DISTINCT FROM g.name
    WHERE x.artist_id <> g.keep_id),
m_genre AS (SELECT 'genre' AS table_name, x.genre_id AS old_id, g.keep_id FROM d_genre x
    JOIN (SELECT name, MIN(genre_id) AS keep_id FROM d_genre GROUP BY name) g ON x.name IS NOT DISTINCT FROM g.name
    WHERE x.genre_id <> g.keep_id),
m_media_type AS (SELECT 'media_type' AS table_name, x.media_type_id AS old_id, g.keep_id FROM d_media_type x
    JOIN (SELECT name, MIN(media_type_id) AS keep_id FROM d_media_type GROUP BY name) g
    ON x.name IS NOT DISTINCT FROM g.name WHERE x.media_type_id <> g.keep_id),
d_playlist AS (SELECT playlist_id, name FROM (SELECT *, row_number() OVER (PARTITION BY playlist_id
    ORDER BY name NULLS FIRST) AS rn FROM playlist) WHERE rn = 1),
m_playlist AS (SELECT 'playlist' AS table_name, x.playlist_id AS old_id, g.keep_id FROM d_playlist x
    JOIN (SELECT name, MIN(playlist_id) AS keep_id FROM d_playlist GROUP BY name) g
    ON x.name IS NOT DISTINCT FROM g.name WHERE x.playlist_id <> g.keep_id),
id_map AS (SELECT * FROM m_artist UNION ALL SELECT * FROM m_genre UNION ALL SELECT * FROM m_media_type
    UNION ALL SELECT * FROM m_playlist)
"""

MERGE_DUPLICATES = _with(_MERGE_CTES, "SELECT table_name, old_id, keep_id FROM id_map")
SOURCE_REPAIR = MERGE_DUPLICATES

REPOINT_FOREIGN_KEYS = _with(_MERGE_CTES, """
SELECT DISTINCT COALESCE(m.keep_id, p.playlist_id) AS playlist_id, p.track_id
FROM playlist_track p LEFT JOIN m_playlist m ON p.playlist_id = m.old_id
""")

CLAMP_FUTURE_DATES = """
SELECT invoice_id, CASE WHEN invoice_date > TIMESTAMP '2026-01-01 00:00:00' THEN TIMESTAMP '2026-01-01 00:00:00'
    ELSE invoice_date END AS invoice_date FROM invoice
"""

TRUNCATE_TO_WIDTH = "SELECT track_id, substring(name, 1, 200) AS name, substring(composer, 1, 220) AS composer FROM track"

DIM_ARTIST = _with(STAR, "SELECT * FROM dim_artist")
DIM_GENRE = _with(STAR, "SELECT * FROM dim_genre")
DIM_MEDIA_TYPE = _with(STAR, "SELECT * FROM dim_media_type")
DIM_EMPLOYEE = _with(STAR, "SELECT * FROM dim_employee")
DIM_CUSTOMER = _with(STAR, "SELECT * FROM dim_customer")
DIM_ALBUM = _with(STAR, "SELECT * FROM dim_album")
DIM_TRACK = _with(STAR, "SELECT * FROM dim_track")
DIM_DATE = _with(STAR, "SELECT * FROM dim_date")
EXTRACT_SALES = _with(STAR, "SELECT * FROM extract")
FACT_SALES = _with(STAR, "SELECT * FROM fact_sales")
EXPORT_FACT_CSV = FACT_SALES
STREAM_FACT_LOAD = FACT_SALES

INITIAL_LOAD = _with(STAR, """
SELECT 'dim_artist' AS table_name, COUNT(*) AS row_count FROM dim_artist
UNION ALL SELECT 'dim_album', COUNT(*) FROM dim_album UNION ALL SELECT 'dim_track', COUNT(*) FROM dim_track
UNION ALL SELECT 'dim_genre', COUNT(*) FROM dim_genre UNION ALL SELECT 'dim_media_type', COUNT(*) FROM dim_media_type
UNION ALL SELECT 'dim_date', COUNT(*) FROM dim_date UNION ALL SELECT 'dim_employee', COUNT(*) FROM dim_employee
UNION ALL SELECT 'dim_customer', COUNT(*) FROM dim_customer UNION ALL SELECT 'fact_sales', COUNT(*) FROM fact_sales
""")

WAREHOUSE_RESET = _with(STAR, """
SELECT 'dim_artist' AS table_name, 0 AS row_count, COUNT(*) AS last_key FROM dim_artist
UNION ALL SELECT 'dim_album', 0, COUNT(*) FROM dim_album UNION ALL SELECT 'dim_track', 0, COUNT(*) FROM dim_track
UNION ALL SELECT 'dim_genre', 0, COUNT(*) FROM dim_genre
UNION ALL SELECT 'dim_media_type', 0, COUNT(*) FROM dim_media_type
UNION ALL SELECT 'dim_date', 0, COUNT(*) FROM dim_date UNION ALL SELECT 'dim_employee', 0, COUNT(*) FROM dim_employee
UNION ALL SELECT 'dim_customer', 0, COUNT(*) FROM dim_customer
UNION ALL SELECT 'fact_sales', 0, COUNT(*) FROM fact_sales
""")

FULL_REFRESH = _with(STAR, """
SELECT 'dim_artist' AS table_name, COUNT(*) AS row_count, COUNT(*) + 1 AS min_key, 2 * COUNT(*) AS max_key
    FROM dim_artist
UNION ALL SELECT 'dim_album', COUNT(*), COUNT(*) + 1, 2 * COUNT(*) FROM dim_album
UNION ALL SELECT 'dim_track', COUNT(*), COUNT(*) + 1, 2 * COUNT(*) FROM dim_track
UNION ALL SELECT 'dim_genre', COUNT(*), COUNT(*) + 1, 2 * COUNT(*) FROM dim_genre
UNION ALL SELECT 'dim_media_type', COUNT(*), COUNT(*) + 1, 2 * COUNT(*) FROM dim_media_type
UNION ALL SELECT 'dim_date', COUNT(*), COUNT(*) + 1, 2 * COUNT(*) FROM dim_date
UNION ALL SELECT 'dim_employee', COUNT(*), COUNT(*) + 1, 2 * COUNT(*) FROM dim_employee
UNION ALL SELECT 'dim_customer', COUNT(*), COUNT(*) + 1, 2 * COUNT(*) FROM dim_customer
UNION ALL SELECT 'fact_sales', COUNT(*), COUNT(*) + 1, 2 * COUNT(*) FROM fact_sales
""")

LOOKUP_KEYS = _with(STAR, """
SELECT t.track_id, a.album_key, m.media_type_key, g.genre_key FROM track t
LEFT JOIN dim_album a ON t.album_id = a.album_id
LEFT JOIN dim_media_type m ON t.media_type_id = m.media_type_id
LEFT JOIN dim_genre g ON t.genre_id = g.genre_id
""")

SURROGATE_KEYS = """
SELECT customer_id, row_number() OVER (ORDER BY customer_id) AS customer_key
FROM (SELECT DISTINCT customer_id FROM store_customer WHERE customer_id IS NOT NULL)
"""

SPENDING_BY_REGION = _with(STAR, "SELECT * FROM spending ORDER BY total_spending DESC, region NULLS FIRST")

CUSTOMER_SHARE_BY_REGION = _with(STAR, """
SELECT region, number_of_customers, 100.0 * number_of_customers / SUM(number_of_customers) OVER () AS share_percent
FROM spending
""")

TRACK_SALES = _with(STAR, """
SELECT t.name AS track_name, SUM(f.quantity) AS quantity_sold, CAST(SUM(f.total_amount) AS DECIMAL(20,2)) AS revenue
FROM fact_sales f JOIN dim_track t ON f.track_key = t.track_key JOIN dim_date d ON f.date_key = d.date_key
WHERE d.year = 2023 GROUP BY t.name ORDER BY revenue DESC, track_name NULLS LAST
""")

TOP_TRACKS = _with(STAR, """
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, track_name NULLS LAST) AS INTEGER) AS position, *
FROM (SELECT t.name AS track_name, SUM(f.quantity) AS quantity_sold,
      CAST(SUM(f.total_amount) AS DECIMAL(20,2)) AS revenue
      FROM fact_sales f JOIN dim_track t ON f.track_key = t.track_key JOIN dim_date d ON f.date_key = d.date_key
      WHERE d.year = 2023 GROUP BY t.name)
ORDER BY position LIMIT 20
""")

ALBUM_SALES = _with(STAR, """
SELECT a.title AS album_title, SUM(f.quantity) AS quantity_sold, CAST(SUM(f.total_amount) AS DECIMAL(20,2)) AS revenue
FROM fact_sales f JOIN dim_album a ON f.album_key = a.album_key JOIN dim_date d ON f.date_key = d.date_key
WHERE d.year = 2023 GROUP BY a.title ORDER BY revenue DESC, album_title NULLS LAST
""")

ARTIST_SALES = _with(STAR, """
SELECT r.artist_key, r.name AS artist_name, SUM(f.quantity) AS quantity_sold,
    CAST(SUM(f.total_amount) AS DECIMAL(20,2)) AS revenue
FROM fact_sales f JOIN dim_album a ON f.album_key = a.album_key JOIN dim_artist r ON a.artist_key = r.artist_key
JOIN dim_date d ON f.date_key = d.date_key
WHERE d.date BETWEEN DATE '2023-01-01' AND DATE '2023-12-31'
GROUP BY r.artist_key, r.name ORDER BY revenue DESC, r.artist_key
""")

EMPLOYEE_SALES = _with(STAR, """
SELECT e.employee_key, e.first_name, e.last_name, e.title, CAST(SUM(f.total_amount) AS DECIMAL(20,2)) AS revenue,
    COUNT(*) AS lines, COUNT(DISTINCT f.customer_key) AS customers
FROM fact_sales f JOIN dim_employee e ON f.employee_key = e.employee_key
GROUP BY e.employee_key, e.first_name, e.last_name, e.title ORDER BY revenue DESC, e.employee_key
""")

MONTHLY_REVENUE = _with(STAR, """
SELECT d.year, d.month, CAST(SUM(f.total_amount) AS DECIMAL(20,2)) AS revenue, SUM(f.quantity) AS quantity_sold,
    COUNT(*) AS lines
FROM fact_sales f JOIN dim_date d ON f.date_key = d.date_key GROUP BY d.year, d.month ORDER BY d.year, d.month
""")

OLAP_QUERY = _with(STAR, """
SELECT f.media_type_key, CAST(SUM(f.total_amount) AS DECIMAL(20,2)) AS total_sales, COUNT(*) AS count
FROM fact_sales f LEFT JOIN dim_date d ON f.date_key = d.date_key
WHERE f.quantity >= 1 AND (year(d.date) = 2023 OR year(d.date) = 2024) GROUP BY f.media_type_key
""")

SALES_BY_ALBUM_KEY = _with(STAR, """
SELECT album_key, CAST(SUM(total_amount) AS DECIMAL(20,2)) AS total_sales, COUNT(*) AS count
FROM fact_sales GROUP BY album_key
""")

SALES_BY_GENRE_KEY = _with(STAR, """
SELECT genre_key, CAST(SUM(total_amount) AS DECIMAL(20,2)) AS total_sales, COUNT(*) AS count
FROM fact_sales GROUP BY genre_key
""")

SALES_IN_QUARTER = _with(STAR, """
SELECT f.date_key, CAST(SUM(f.total_amount) AS DECIMAL(20,2)) AS total_sales, COUNT(*) AS count
FROM fact_sales f JOIN dim_date d ON f.date_key = d.date_key WHERE d.year = 2023 AND d.quarter = 1
GROUP BY f.date_key
""")

COERCE_JOIN_KEYS = _with(STAR, """
SELECT 'fact_sales' AS table_name, COUNT(*) AS rows_in, COUNT(*) - COUNT(album_key) AS rows_dropped,
    COUNT(album_key) AS rows_kept FROM fact_sales
UNION ALL SELECT 'dim_album', COUNT(*), COUNT(*) - COUNT(album_key), COUNT(album_key) FROM dim_album
""")

STAR_VIEW = _with(STAR, "SELECT * FROM star")
PIVOT_CUBE = _with(STAR, "SELECT * FROM cube")
CUBE_ANALYSIS = PIVOT_CUBE
EXPORT_CUBE_CSV = None  # its layout follows the populated members; no fixed SQL

OLAP_SLICE = _with(STAR, """
SELECT quarter, month, day,
    CAST(SUM(CASE WHEN genre_name = 'Rock' THEN total_amount ELSE 0 END) AS DECIMAL(20,2)) AS total_amount
FROM cube WHERE year = 2023 AND EXISTS (SELECT 1 FROM cube WHERE genre_name = 'Rock')
GROUP BY quarter, month, day
""")

OLAP_DICE = _with(STAR, """
SELECT genre_name, quarter, CAST(SUM(total_amount) AS DECIMAL(20,2)) AS total_amount FROM star
WHERE genre_name IN ('Rock', 'Jazz') AND year = 2023 AND quarter IN (1, 2) GROUP BY genre_name, quarter
""")

OLAP_DRILL_DOWN = _with(STAR, """
SELECT month, CAST(SUM(total_amount) AS DECIMAL(20,2)) AS total_amount FROM star
WHERE genre_name = 'Rock' AND year = 2023 GROUP BY month
""")

OLAP_ROLL_UP = _with(STAR, """
SELECT quarter, CAST(SUM(total_amount) AS DECIMAL(20,2)) AS total_amount FROM star WHERE year = 2023 GROUP BY quarter
""")

DENORMALIZE_DIMENSIONS = _with(STAR, """
SELECT DISTINCT a.album_key, a.album_id, a.title, a.artist_key, r.artist_id, r.name
FROM dim_album a JOIN dim_artist r ON a.artist_key = r.artist_key
""")

NORMALIZE_DIMENSION = _with(STAR, """
SELECT row_number() OVER (ORDER BY city NULLS FIRST, state NULLS FIRST, country NULLS FIRST) AS location_id,
    city, state, country FROM (SELECT DISTINCT city, state, country FROM dim_customer)
""")


def reference_queries() -> dict[str, str]:
    """Reference SQL by job name."""
    return {name.lower(): sql.strip() for name, sql in globals().items()
            if name.isupper() and not name.startswith("_") and isinstance(sql, str)
            and name not in ("DEDUPED", "STAR", "CLEANSED")}


def _orphan_free(alias: str, checks: list[tuple[str, str, str]]) -> str:
    """Conditions that every non-NULL reference of ``alias`` matches a parent key."""
    return " AND ".join(
        f"({alias}.{col} IS NULL OR {alias}.{col} IN (SELECT {pcol} FROM {parent}))" for col, parent, pcol in checks)


DROP_ORPHANS = f"""
WITH o_album AS (SELECT * FROM album x WHERE {_orphan_free('x', [('artist_id', 'artist', 'artist_id')])}),
o_customer AS (SELECT * FROM store_customer x WHERE {_orphan_free('x', [('support_rep_id', 'employee', 'employee_id')])}),
o_track AS (SELECT * FROM track x WHERE {_orphan_free('x', [('album_id', 'o_album', 'album_id'),
    ('media_type_id', 'media_type', 'media_type_id'), ('genre_id', 'genre', 'genre_id')])}),
o_invoice AS (SELECT * FROM invoice x WHERE {_orphan_free('x', [('customer_id', 'o_customer', 'customer_id')])}),
o_line AS (SELECT * FROM invoice_line x WHERE {_orphan_free('x', [('invoice_id', 'o_invoice', 'invoice_id'),
    ('track_id', 'o_track', 'track_id')])}),
o_pt AS (SELECT * FROM playlist_track x WHERE {_orphan_free('x', [('playlist_id', 'playlist', 'playlist_id'),
    ('track_id', 'o_track', 'track_id')])})
SELECT 'artist' AS table_name, COUNT(*) AS rows_kept FROM artist
UNION ALL SELECT 'genre', COUNT(*) FROM genre UNION ALL SELECT 'media_type', COUNT(*) FROM media_type
UNION ALL SELECT 'employee', COUNT(*) FROM employee UNION ALL SELECT 'playlist', COUNT(*) FROM playlist
UNION ALL SELECT 'album', COUNT(*) FROM o_album UNION ALL SELECT 'store_customer', COUNT(*) FROM o_customer
UNION ALL SELECT 'track', COUNT(*) FROM o_track UNION ALL SELECT 'invoice', COUNT(*) FROM o_invoice
UNION ALL SELECT 'invoice_line', COUNT(*) FROM o_line UNION ALL SELECT 'playlist_track', COUNT(*) FROM o_pt
"""

# The keys that survive the cleansing chain: duplicates, out-of-range rows and orphans of final parents removed.
CLEANSED = DEDUPED + f""",
d_playlist AS (SELECT DISTINCT ON (playlist_id) playlist_id, name FROM playlist ORDER BY playlist_id, name NULLS FIRST),
c_album AS (SELECT * FROM d_album x WHERE {_orphan_free('x', [('artist_id', 'd_artist', 'artist_id')])}),
c_customer AS (SELECT * FROM d_customer x
    WHERE {_orphan_free('x', [('support_rep_id', 'd_employee', 'employee_id')])}),
c_track AS (SELECT * FROM d_track x WHERE COALESCE(milliseconds > 0, TRUE) AND COALESCE(unit_price >= 0, TRUE)
    AND {_orphan_free('x', [('album_id', 'c_album', 'album_id'), ('media_type_id', 'd_media_type', 'media_type_id'),
                            ('genre_id', 'd_genre', 'genre_id')])}),
c_invoice AS (SELECT * FROM d_invoice x WHERE COALESCE(total >= 0, TRUE)
    AND {_orphan_free('x', [('customer_id', 'c_customer', 'customer_id')])}),
c_line AS (SELECT * FROM d_line x WHERE COALESCE(quantity > 0, TRUE) AND COALESCE(unit_price >= 0, TRUE)
    AND {_orphan_free('x', [('invoice_id', 'c_invoice', 'invoice_id'), ('track_id', 'c_track', 'track_id')])}),
c_pt AS (SELECT DISTINCT * FROM playlist_track x
    WHERE {_orphan_free('x', [('playlist_id', 'd_playlist', 'playlist_id'), ('track_id', 'c_track', 'track_id')])})
"""

SOURCE_CLEANSE = _with(CLEANSED, """
SELECT 'artist' AS table_name, (SELECT COUNT(*) FROM artist) AS rows_in, (SELECT COUNT(*) FROM d_artist) AS rows_out
UNION ALL SELECT 'album', (SELECT COUNT(*) FROM album), (SELECT COUNT(*) FROM c_album)
UNION ALL SELECT 'genre', (SELECT COUNT(*) FROM genre), (SELECT COUNT(*) FROM d_genre)
UNION ALL SELECT 'media_type', (SELECT COUNT(*) FROM media_type), (SELECT COUNT(*) FROM d_media_type)
UNION ALL SELECT 'track', (SELECT COUNT(*) FROM track), (SELECT COUNT(*) FROM c_track)
UNION ALL SELECT 'employee', (SELECT COUNT(*) FROM employee), (SELECT COUNT(*) FROM d_employee)
UNION ALL SELECT 'store_customer', (SELECT COUNT(*) FROM store_customer), (SELECT COUNT(*) FROM c_customer)
UNION ALL SELECT 'invoice', (SELECT COUNT(*) FROM invoice), (SELECT COUNT(*) FROM c_invoice)
UNION ALL SELECT 'invoice_line', (SELECT COUNT(*) FROM invoice_line), (SELECT COUNT(*) FROM c_line)
UNION ALL SELECT 'playlist', (SELECT COUNT(*) FROM playlist), (SELECT COUNT(*) FROM d_playlist)
UNION ALL SELECT 'playlist_track', (SELECT COUNT(*) FROM playlist_track), (SELECT COUNT(*) FROM c_pt)
""")

# Warehouse row counts after cleansing, merging records stored twice (artist, genre, media type:
# one row per group of equal names) and clamping invoice dates to 2026-01-01.
NIGHTLY_WAREHOUSE_BUILD = _with(CLEANSED, """
SELECT 'dim_artist' AS table_name, (SELECT COUNT(*) FROM (SELECT DISTINCT name FROM d_artist)) AS row_count
UNION ALL SELECT 'dim_album', (SELECT COUNT(*) FROM c_album)
UNION ALL SELECT 'dim_track', (SELECT COUNT(*) FROM c_track)
UNION ALL SELECT 'dim_genre', (SELECT COUNT(*) FROM (SELECT DISTINCT name FROM d_genre))
UNION ALL SELECT 'dim_media_type', (SELECT COUNT(*) FROM (SELECT DISTINCT name FROM d_media_type))
UNION ALL SELECT 'dim_date', (SELECT COUNT(DISTINCT CAST(LEAST(invoice_date, TIMESTAMP '2026-01-01 00:00:00') AS DATE))
    FROM c_invoice)
UNION ALL SELECT 'dim_employee', (SELECT COUNT(*) FROM d_employee)
UNION ALL SELECT 'dim_customer', (SELECT COUNT(*) FROM c_customer)
UNION ALL SELECT 'fact_sales', (SELECT COUNT(*) FROM c_line l JOIN c_invoice i ON l.invoice_id = i.invoice_id
    JOIN c_track t ON l.track_id = t.track_id JOIN c_customer c ON i.customer_id = c.customer_id)
""")

# Default batch sizes per table; new ids continue after each table's largest id.
_BATCH = [("artist", "artist_id", 10), ("genre", "genre_id", 5), ("media_type", "media_type_id", 3),
          ("album", "album_id", 20), ("track", "track_id", 50), ("employee", "employee_id", 5),
          ("store_customer", "customer_id", 15), ("invoice", "invoice_id", 30),
          ("invoice_line", "invoice_line_id", 100), ("playlist", "playlist_id", 5)]

GENERATE_TABLES = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, {n} AS rows_added, COALESCE(MAX({k}), 0) + 1 AS first_id, "
    f"COALESCE(MAX({k}), 0) + {n} AS last_id FROM {t}" for t, k, n in _BATCH)

# Runs of letters that have a case form; each run gets its first letter upper case, the rest lower.
_CASED = r"\p{Lu}\p{Ll}\p{Lt}"


def _title(col: str) -> str:
    stripped = f"regexp_replace({col}, '^{_WHITE}+|{_WHITE}+$', '', 'g')"
    runs = f"regexp_extract_all({stripped}, '([{_CASED}]+|[^{_CASED}]+)')"
    body = (f"array_to_string(list_transform({runs}, lambda x: CASE WHEN regexp_matches(x, '^[{_CASED}]') "
            f"THEN upper(x[1]) || lower(x[2:]) ELSE x END), '')")
    return f"CASE WHEN {col} IS NULL OR {col} = '' THEN NULL ELSE {body} END AS {col}"


def _email(col: str) -> str:
    e = f"lower(regexp_replace({col}, '^{_WHITE}+|{_WHITE}+$', '', 'g'))"
    return f"CASE WHEN regexp_matches({e}, '^[^@]+@[^@]+\\.[^@]') THEN {e} END AS {col}"


def _staged(table: str, columns: list[str], titled: set[str], emails: set[str] = frozenset()) -> str:
    cols = [_title(c) if c in titled else _email(c) if c in emails else c for c in columns]
    return f"SELECT {', '.join(cols)} FROM {table}"


TITLE_CASE = f"SELECT artist_id, name, {_title('name').replace(' AS name', ' AS titled')} FROM artist"

STAGED_CUSTOMER = _staged(
    "store_customer",
    ["customer_id", "first_name", "last_name", "company", "address", "city", "state", "country", "postal_code",
     "phone", "fax", "email", "support_rep_id"],
    {"first_name", "last_name", "company", "address", "city", "state", "country"}, {"email"})

STAGED_EMPLOYEE = _staged(
    "employee",
    ["employee_id", "last_name", "first_name", "title", "reports_to", "birth_date", "hire_date", "address", "city",
     "state", "country", "postal_code", "phone", "fax", "email"],
    {"last_name", "first_name", "title", "address", "city", "state", "country"}, {"email"})

STAGED_TRACK = _staged(
    "track", ["track_id", "name", "album_id", "media_type_id", "genre_id", "composer", "milliseconds", "bytes",
              "unit_price"], {"name", "composer"})

STAGED_INVOICE = _staged(
    "invoice", ["invoice_id", "customer_id", "invoice_date", "billing_address", "billing_city", "billing_state",
                "billing_country", "billing_postal_code", "total"],
    {"billing_address", "billing_city", "billing_state", "billing_country"})
