"""Reference SQL (DuckDB) for the analyses, over the extracts registered by table name."""

from __future__ import annotations

from .reference_sql import DEDUPED, STAR

TEAM_SALES = "WITH RECURSIVE " + STAR.strip() + """,
own AS (SELECT e.employee_id, e.reports_to, CAST(COALESCE(SUM(f.total_amount), 0) AS DECIMAL(20,2)) AS own_sales
    FROM dim_employee e LEFT JOIN fact_sales f ON f.employee_key = e.employee_key GROUP BY ALL),
team AS (SELECT employee_id AS head, employee_id AS member FROM dim_employee
    UNION SELECT t.head, e.employee_id FROM team t JOIN dim_employee e ON e.reports_to = t.member)
SELECT head AS employee_id, COUNT(*) AS team_size, MAX(h.own_sales) AS own_sales,
    CAST(SUM(m.own_sales) AS DECIMAL(20,2)) AS team_sales
FROM team JOIN own m ON m.employee_id = member JOIN own h ON h.employee_id = head GROUP BY head
"""

ALSO_BOUGHT_ARTISTS = "WITH " + STAR.strip() + """,
held AS (SELECT DISTINCT e.invoice_id, a.artist_id FROM extract e JOIN d_album a ON e.album_id = a.album_id
    WHERE a.artist_id IN (SELECT artist_id FROM artist)),
pairs AS (SELECT a.artist_id, b.artist_id AS other_artist_id, COUNT(*) AS shared_invoices
    FROM held a JOIN held b ON a.invoice_id = b.invoice_id AND a.artist_id <> b.artist_id GROUP BY ALL)
SELECT artist_id, row_number() OVER (PARTITION BY artist_id ORDER BY shared_invoices DESC, other_artist_id) AS position,
    other_artist_id, shared_invoices FROM pairs QUALIFY position <= 5
"""

CUSTOMER_RETENTION = "WITH " + STAR.strip() + """,
sold AS (SELECT f.customer_key, date_trunc('month', d.date) AS month, f.total_amount
    FROM fact_sales f JOIN dim_date d ON f.date_key = d.date_key),
started AS (SELECT customer_key, MIN(month) AS cohort_month FROM sold GROUP BY ALL),
sizes AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM started GROUP BY ALL)
SELECT CAST(cohort_month AS DATE) AS cohort_month, date_diff('month', cohort_month, month) AS months_since, cohort_size,
    COUNT(DISTINCT customer_key) AS active_customers,
    100.0 * CAST(COUNT(DISTINCT customer_key) AS DOUBLE) / MAX(cohort_size) AS retention_percent,
    CAST(SUM(total_amount) AS DECIMAL(20,2)) AS revenue
FROM sold JOIN started USING (customer_key) JOIN sizes USING (cohort_month) GROUP BY ALL
"""

LOAD_RECONCILIATION = "WITH " + STAR.strip() + """,
numbered AS (SELECT *, row_number() OVER (PARTITION BY invoice_line_id ORDER BY invoice_id NULLS FIRST,
    track_id NULLS FIRST, unit_price NULLS FIRST, quantity NULLS FIRST) AS rn FROM invoice_line)
SELECT year(i.invoice_date) AS year, CASE WHEN rn > 1 THEN 'repeated' WHEN i.invoice_id IS NULL THEN 'no invoice'
    WHEN l.track_id NOT IN (SELECT track_id FROM track) THEN 'no track'
    WHEN i.customer_id NOT IN (SELECT customer_id FROM store_customer) THEN 'no customer' ELSE 'loaded' END AS outcome,
    COUNT(*) AS line_count, CAST(SUM(l.quantity * l.unit_price) AS DECIMAL(20,2)) AS amount
FROM numbered l LEFT JOIN d_invoice i ON l.invoice_id = i.invoice_id GROUP BY ALL
"""

# Columns that describe a dimension, and the fact's way to it.
_ATTRIBUTES = {
    "dim_artist": ["name"], "dim_album": ["title"], "dim_genre": ["name"], "dim_media_type": ["name"],
    "dim_track": ["name", "composer", "milliseconds", "bytes"], "dim_date": ["date", "day", "month", "year", "quarter"],
    "dim_employee": ["first_name", "last_name", "title", "CAST(hire_date AS DATE)"],
    "dim_customer": ["first_name", "last_name", "company", "address", "city", "state", "country", "postal_code"]}


def _values_of(dimension: str, column: str) -> str:
    key = dimension.removeprefix("dim_") + "_key"
    name = "hire_date" if "hire_date" in column else column
    through = "LEFT JOIN dim_album a ON f.album_key = a.album_key LEFT JOIN dim_artist d ON a.artist_key = d.artist_key"
    if dimension != "dim_artist":
        through = f"LEFT JOIN {dimension} d ON f.{key} = d.{key}"
    value = column.replace("hire_date", "d.hire_date") if name != column else f"d.{column}"
    return (f"SELECT '{dimension}' AS dimension, '{name}' AS attribute, CAST({value} AS VARCHAR) AS value, COUNT(*) AS line_count, "
            f"CAST(SUM(f.total_amount) AS DECIMAL(20,2)) AS total_sales FROM fact_sales f {through} GROUP BY ALL")


FILTER_VALUES = "WITH " + STAR.strip() + "\n" + "\nUNION ALL ".join(_values_of(d, c) for d, cs in _ATTRIBUTES.items() for c in cs)

BILLING_RECONCILIATION = "WITH " + DEDUPED.strip() + """,
sums AS (SELECT invoice_id, COUNT(*) AS n, SUM(quantity * unit_price) AS amount FROM d_line GROUP BY ALL)
SELECT COALESCE(i.invoice_id, s.invoice_id) AS invoice_id, i.customer_id, i.invoice_date, i.total AS billed_total,
    COALESCE(n, 0) AS line_count, CAST(COALESCE(amount, 0) AS DECIMAL(20,2)) AS line_total,
    CAST(COALESCE(i.total, 0) - COALESCE(amount, 0) AS DECIMAL(20,2)) AS difference
FROM d_invoice i FULL JOIN sums s ON i.invoice_id = s.invoice_id
WHERE i.invoice_id IS NULL OR COALESCE(i.total, 0) <> COALESCE(amount, 0)
"""

COMPOSER_SALES = "WITH " + STAR.strip() + """,
named AS (SELECT track_key, list_distinct(list_filter(list_transform(string_split_regex(composer, '[,/&]'),
    lambda x: lower(regexp_replace(x, '^[\\s\\p{Z}\\x{1c}-\\x{1f}\\x{85}]+|[\\s\\p{Z}\\x{1c}-\\x{1f}\\x{85}]+$', '', 'g'))), lambda x: x <> '')) AS names
    FROM dim_track),
listed AS (SELECT track_key, unnest(CASE WHEN len(names) > 0 THEN names ELSE [NULL] END) AS composer FROM named)
SELECT composer, COUNT(DISTINCT f.track_key) AS track_count, CAST(SUM(quantity) AS BIGINT) AS quantity_sold,
    CAST(SUM(total_amount) AS DECIMAL(20,2)) AS revenue
FROM fact_sales f JOIN listed l ON f.track_key = l.track_key GROUP BY composer
"""

_TIMES = {"total": [], "year": ["year"], "quarter": ["year", "quarter"], "month": ["year", "quarter", "month"]}


def _level(time: str, by_country: bool, by_genre: bool) -> str:
    held = _TIMES[time] + ["country"] * by_country + ["genre_name"] * by_genre
    y, q, m, c, g = (x if x in held else f"NULL AS {x}" for x in ("year", "quarter", "month", "country", "genre_name"))
    return (f"SELECT '{time}' AS time_level, {y}, {q}, {m}, {by_country} AS by_country, {c}, {by_genre} AS by_genre, {g}, COUNT(*) AS line_count, "
            f"COUNT(DISTINCT customer_key) AS customers, CAST(SUM(total_amount) AS DECIMAL(20,2)) AS revenue FROM sold"
            + (f" GROUP BY {', '.join(held)}" if held else " HAVING COUNT(*) > 0"))


SALES_ALL_LEVELS = "WITH " + STAR.strip() + """,
sold AS (SELECT f.customer_key, f.total_amount, d.year, d.quarter, d.month, c.country, g.name AS genre_name FROM fact_sales f
    JOIN dim_date d ON f.date_key = d.date_key LEFT JOIN dim_customer c ON f.customer_key = c.customer_key
    LEFT JOIN dim_genre g ON f.genre_key = g.genre_key)
""" + "\nUNION ALL ".join(_level(t, c, g) for t in _TIMES for c in (False, True) for g in (False, True))

ANALYSIS_SQL = {
    "team_sales": TEAM_SALES,
    "also_bought_artists": ALSO_BOUGHT_ARTISTS,
    "customer_retention": CUSTOMER_RETENTION,
    "load_reconciliation": LOAD_RECONCILIATION,
    "filter_values": FILTER_VALUES,
    "billing_reconciliation": BILLING_RECONCILIATION,
    "composer_sales": COMPOSER_SALES,
    "sales_all_levels": SALES_ALL_LEVELS,
}
