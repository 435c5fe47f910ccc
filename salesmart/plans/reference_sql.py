"""Reference SQL for the plans, written for DuckDB over the source tables.

Each constant states, in plain SQL over views named like the source tables,
what one query returns.  The test suite runs them in DuckDB and compares the
rows with the Spark plans.  They are specifications, not the implementation:
the Spark plans are shaped for scale, these for readability.

Half-even rounding of a mean is done on whole units (cents) with integer
arithmetic, because DuckDB divides decimals as doubles.
"""

from __future__ import annotations

from salesmart.plans.customer_periods import PERIODS_SQL
from salesmart.plans.item_path import CROSS_STORE_SQL
from salesmart.plans.latest_rental import LATEST_RENTAL_SQL
from salesmart.plans.profile import PROFILE_SQL


def half_even(units: str, den: str) -> str:
    """SQL for ``round_half_even(units / den)`` on integers (``den`` > 0)."""
    m = f"abs({units})"
    q = f"({m} // {den})"
    r = f"({m} % {den})"
    return (f"(sign({units}) * ({q} + CASE WHEN 2 * {r} > {den} "
            f"OR (2 * {r} = {den} AND {q} % 2 = 1) THEN 1 ELSE 0 END))")


def mean2(total: str, n: str) -> str:
    """Half-even mean of a money total over a count, as ``DECIMAL(18,2)``."""
    cents = f"CAST(round({total} * 100) AS BIGINT)"
    return f"CAST({half_even(cents, n)} / 100.0 AS DECIMAL(18,2))"


# ------------------------------------------------------------ shared pieces

STAFF_COUNTRY = """
staff_country AS (
  SELECT st.staff_id, co.country
  FROM film_staff st
  JOIN film_store s ON st.store_id = s.store_id
  JOIN film_address a ON s.address_id = a.address_id
  JOIN film_city ci ON a.city_id = ci.city_id
  JOIN film_country co ON ci.country_id = co.country_id)"""

ITEM_COUNTRY = """
item_country AS (
  SELECT r.rental_id, co.country
  FROM film_rental r
  JOIN film_inventory i ON r.inventory_id = i.inventory_id
  JOIN film_store s ON i.store_id = s.store_id
  JOIN film_address a ON s.address_id = a.address_id
  JOIN film_city ci ON a.city_id = ci.city_id
  JOIN film_country co ON ci.country_id = co.country_id)"""

CUSTOMER_HOME = """
customer_home AS (
  SELECT c.customer_id, co.country
  FROM film_customer c
  JOIN film_address a ON c.address_id = a.address_id
  JOIN film_city ci ON a.city_id = ci.city_id
  JOIN film_country co ON ci.country_id = co.country_id)"""

FILM_PAY = """
film_pay AS (SELECT DISTINCT * FROM film_payment)"""

MUSIC_INV = """
music_inv AS (SELECT DISTINCT * FROM music_invoices),
music_lines AS (SELECT DISTINCT * FROM music_invoice_items),
inv_units AS (
  SELECT invoice_id, COUNT(*) AS n_lines, SUM(COALESCE(quantity, 0)) AS units,
         SUM(unit_price * COALESCE(quantity, 0)) AS line_total
  FROM music_lines GROUP BY invoice_id)"""

FILM_STAGE = f"""
film_daily AS (
  SELECT CAST(p.payment_date AS DATE) AS trans_date, sc.country AS store_country,
         SUM(p.amount) AS rev, COUNT(*) AS n, COUNT(DISTINCT p.customer_id) AS nc
  FROM film_pay p JOIN staff_country sc ON p.staff_id = sc.staff_id
  WHERE p.payment_date IS NOT NULL
  GROUP BY 1, 2),
film_stage AS (
  SELECT trans_date, store_country, CAST(rev AS DECIMAL(20,2)) AS total_revenue,
         {mean2('rev', 'n')} AS average_revenue, CAST(n AS BIGINT) AS total_units,
         CAST(1 AS DECIMAL(18,2)) AS average_units, CAST(nc AS BIGINT) AS num_customers,
         CAST(1 AS BIGINT) AS min_units, CAST(1 AS BIGINT) AS max_units, 'film' AS channel
  FROM film_daily)"""

MUSIC_STAGE = f"""
music_daily AS (
  SELECT CAST(i.invoice_date AS DATE) AS trans_date, i.billing_country AS store_country,
         SUM(i.total) AS rev, COUNT(*) AS n, SUM(u.units) AS units, MIN(u.units) AS mn,
         MAX(u.units) AS mx, COUNT(DISTINCT i.customer_id) AS nc
  FROM music_inv i JOIN inv_units u ON i.invoice_id = u.invoice_id
  WHERE i.billing_country IS NOT NULL AND i.billing_country <> ''
  GROUP BY 1, 2),
music_stage AS (
  SELECT trans_date, store_country, CAST(rev AS DECIMAL(20,2)) AS total_revenue,
         {mean2('rev', 'n')} AS average_revenue, CAST(units AS BIGINT) AS total_units,
         CAST({half_even('CAST(units AS BIGINT) * 100', 'n')} / 100.0 AS DECIMAL(18,2))
           AS average_units,
         CAST(nc AS BIGINT) AS num_customers, CAST(mn AS BIGINT) AS min_units,
         CAST(mx AS BIGINT) AS max_units, 'music' AS channel
  FROM music_daily)"""

CUSTOMER_STAGE = """
film_cust AS (
  SELECT h.country AS customer_country, CAST(COUNT(DISTINCT h.customer_id) AS BIGINT)
           AS num_customers, 'film' AS channel
  FROM customer_home h
  WHERE h.customer_id IN (SELECT customer_id FROM film_payment)
  GROUP BY 1),
music_cust AS (
  SELECT country AS customer_country, CAST(COUNT(DISTINCT customer_id) AS BIGINT)
           AS num_customers, 'music' AS channel
  FROM music_customers
  WHERE customer_id IN (SELECT customer_id FROM music_invoices)
    AND country IS NOT NULL AND country <> ''
  GROUP BY 1)"""

MART = """
dim_country AS (
  SELECT CAST(row_number() OVER (ORDER BY name) AS INTEGER) AS country_id, name AS country_name
  FROM (SELECT store_country AS name FROM film_stage UNION
        SELECT store_country FROM music_stage UNION
        SELECT customer_country FROM film_cust UNION
        SELECT customer_country FROM music_cust) u
  WHERE name IS NOT NULL AND name <> ''),
dim_date AS (
  SELECT CAST(row_number() OVER (ORDER BY d) AS INTEGER) AS date_id, d AS date_val,
         CAST(day(d) AS INTEGER) AS day, CAST(month(d) AS INTEGER) AS month,
         CAST(quarter(d) AS INTEGER) AS quarter, CAST(year(d) AS INTEGER) AS year,
         monthname(d) AS month_name
  FROM (SELECT trans_date AS d FROM film_stage UNION SELECT trans_date FROM music_stage) u),
dim_channel AS (SELECT * FROM (VALUES (1, 'film'), (2, 'music')) t(channel_id, channel)),
stacked AS (SELECT * FROM film_stage UNION ALL SELECT * FROM music_stage),
fact_sales AS (
  SELECT CAST(row_number() OVER (ORDER BY dd.date_id, dc.country_id, ch.channel_id) AS BIGINT)
           AS fact_sales_id,
         dd.date_id, dc.country_id AS store_country_id, CAST(ch.channel_id AS INTEGER) AS channel_id,
         CAST(s.total_revenue AS DECIMAL(20,4)) AS total_revenue, s.average_revenue,
         s.total_units, s.average_units, s.num_customers, s.min_units, s.max_units
  FROM stacked s
  JOIN dim_date dd ON s.trans_date = dd.date_val
  JOIN dim_country dc ON s.store_country = dc.country_name
  JOIN dim_channel ch ON s.channel = ch.channel),
fact_customer AS (
  SELECT dc.country_id AS customer_country_id, CAST(ch.channel_id AS INTEGER) AS channel_id,
         c.num_customers
  FROM (SELECT * FROM film_cust UNION ALL SELECT * FROM music_cust) c
  JOIN dim_country dc ON c.customer_country = dc.country_name
  JOIN dim_channel ch ON c.channel = ch.channel),
sales AS (
  SELECT f.fact_sales_id, d.date_val, d.year, d.quarter, d.month, d.month_name,
         c.country_name AS store_country, ch.channel, f.total_revenue, f.total_units,
         f.num_customers
  FROM fact_sales f
  LEFT JOIN dim_date d ON f.date_id = d.date_id
  LEFT JOIN dim_country c ON f.store_country_id = c.country_id
  LEFT JOIN dim_channel ch ON f.channel_id = ch.channel_id),
customers AS (
  SELECT c.country_name AS customer_country, ch.channel, f.num_customers
  FROM fact_customer f
  LEFT JOIN dim_country c ON f.customer_country_id = c.country_id
  LEFT JOIN dim_channel ch ON f.channel_id = ch.channel_id)"""

WITH_MART = ("WITH" + ",".join([FILM_PAY, STAFF_COUNTRY, CUSTOMER_HOME, MUSIC_INV, FILM_STAGE,
                                 MUSIC_STAGE, CUSTOMER_STAGE, MART]) + "\n")

# ------------------------------------------------------------------ staging

DAILY_SALES_FILM = "WITH" + ",".join([FILM_PAY, STAFF_COUNTRY, FILM_STAGE]) + \
    "\nSELECT * FROM film_stage"

DAILY_SALES_MUSIC = "WITH" + ",".join([MUSIC_INV, MUSIC_STAGE]) + "\nSELECT * FROM music_stage"

CUSTOMERS_BY_HOME_COUNTRY_FILM = "WITH" + ",".join([CUSTOMER_HOME, CUSTOMER_STAGE]) + \
    "\nSELECT * FROM film_cust"

CUSTOMERS_BY_HOME_COUNTRY_MUSIC = "WITH" + ",".join([CUSTOMER_HOME, CUSTOMER_STAGE]) + \
    "\nSELECT * FROM music_cust"

INGEST_FILM_PAYMENTS = "WITH" + ",".join([FILM_PAY, STAFF_COUNTRY, CUSTOMER_HOME]) + """
SELECT p.payment_id, p.customer_id, CAST(p.payment_date AS DATE) AS sale_day, p.amount,
       sc.country AS store_country, h.country AS home_country
FROM film_pay p
LEFT JOIN staff_country sc ON p.staff_id = sc.staff_id
LEFT JOIN customer_home h ON p.customer_id = h.customer_id
WHERE p.payment_date IS NOT NULL"""

INGEST_MUSIC_INVOICES = "WITH" + MUSIC_INV + """
SELECT i.invoice_id, i.customer_id, CAST(i.invoice_date AS DATE) AS sale_day, i.total,
       i.billing_country, CAST(COALESCE(u.n_lines, 0) AS BIGINT) AS n_lines,
       CAST(u.units AS BIGINT) AS units, c.country AS home_country
FROM music_inv i
LEFT JOIN inv_units u ON i.invoice_id = u.invoice_id
LEFT JOIN music_customers c ON i.customer_id = c.customer_id"""

# --------------------------------------------------------------------- mart

BUILD_DIM_COUNTRY = WITH_MART + "SELECT * FROM dim_country"
BUILD_DIM_DATE = WITH_MART + "SELECT * FROM dim_date"
BUILD_FACT_SALES = WITH_MART + "SELECT * FROM fact_sales"
BUILD_FACT_CUSTOMER = WITH_MART + "SELECT * FROM fact_customer"
DENORMALIZE_SALES = WITH_MART + "SELECT * FROM sales"
DENORMALIZE_CUSTOMERS = WITH_MART + "SELECT * FROM customers"

# ------------------------------------------------------------------ reports

BEST_YEAR = WITH_MART + """
SELECT CAST(year AS INTEGER) AS year, CAST(SUM(total_revenue) AS DECIMAL(22,2)) AS revenue
FROM sales GROUP BY year ORDER BY SUM(total_revenue) DESC, year LIMIT 1"""

BEST_YEAR_COUNTRY = WITH_MART + """
SELECT CAST(year AS INTEGER) AS year, store_country AS country,
       CAST(SUM(total_revenue) AS DECIMAL(22,2)) AS revenue
FROM sales GROUP BY year, store_country
ORDER BY SUM(total_revenue) DESC, year, store_country LIMIT 1"""

RUNNER_UP_COUNTRY = WITH_MART + """,
pairs AS (SELECT year, store_country, SUM(total_revenue) AS rev FROM sales GROUP BY 1, 2),
best AS (SELECT year FROM pairs ORDER BY rev DESC, year, store_country LIMIT 1),
ranked AS (
  SELECT p.store_country, p.rev,
         row_number() OVER (ORDER BY p.rev DESC, p.store_country) AS pos
  FROM pairs p JOIN best b ON p.year = b.year)
SELECT CAST(b.year AS INTEGER) AS year, r.store_country AS country,
       CAST(r.rev AS DECIMAL(22,2)) AS revenue
FROM best b LEFT JOIN ranked r ON r.pos = 2"""

YEAR_RANGE = WITH_MART + """
SELECT CAST(MIN(year) AS INTEGER) AS start_year, CAST(MAX(year) AS INTEGER) AS end_year FROM sales"""

TOP_COUNTRIES_RECENT_YEARS = WITH_MART + """,
yrs AS (SELECT DISTINCT year FROM sales ORDER BY year DESC LIMIT 2),
y AS (SELECT CASE WHEN COUNT(*) = 2 THEN MIN(year) END AS y1, MAX(year) AS y2 FROM yrs),
per AS (
  SELECT s.store_country, SUM(s.total_revenue) AS total,
         SUM(CASE WHEN s.year = y.y1 THEN s.total_revenue ELSE 0 END) AS r1,
         SUM(CASE WHEN s.year = y.y2 THEN s.total_revenue ELSE 0 END) AS r2,
         MAX(CASE WHEN s.year IN (y.y1, y.y2) THEN 1 ELSE 0 END) AS recent
  FROM sales s, y GROUP BY s.store_country),
top AS (
  SELECT *, row_number() OVER (ORDER BY total DESC, store_country) AS rnk
  FROM per WHERE recent = 1)
SELECT CAST(rnk AS INTEGER) AS rank, store_country AS country, CAST(y.y1 AS INTEGER) AS first_year,
       CAST(y.y2 AS INTEGER) AS second_year,
       CAST(CASE WHEN y.y1 IS NOT NULL THEN r1 END AS DECIMAL(22,2)) AS revenue_first_year,
       CAST(r2 AS DECIMAL(22,2)) AS revenue_second_year, CAST(total AS DECIMAL(22,2)) AS total_revenue
FROM top, y WHERE rnk <= 5"""

QUARTERLY_REVENUE_BY_COUNTRY = WITH_MART + f""",
q AS (
  SELECT store_country,
         SUM(CASE WHEN quarter = 1 THEN total_revenue ELSE 0 END) AS q1,
         SUM(CASE WHEN quarter = 2 THEN total_revenue ELSE 0 END) AS q2,
         SUM(CASE WHEN quarter = 3 THEN total_revenue ELSE 0 END) AS q3,
         SUM(CASE WHEN quarter = 4 THEN total_revenue ELSE 0 END) AS q4
  FROM sales GROUP BY store_country),
t AS (SELECT *, q1 + q2 + q3 + q4 AS total,
             row_number() OVER (ORDER BY q1 + q2 + q3 + q4 DESC, store_country) AS rnk FROM q)
SELECT CAST(rnk AS INTEGER) AS rank, store_country AS country,
       CAST(q1 AS DECIMAL(22,2)) AS q1, CAST(q2 AS DECIMAL(22,2)) AS q2,
       CAST(q3 AS DECIMAL(22,2)) AS q3, CAST(q4 AS DECIMAL(22,2)) AS q4,
       CAST({half_even('CAST(round(total * 100) AS BIGINT)', '400')} AS DECIMAL(22,0)) AS average
FROM t WHERE rnk <= 5"""

CUSTOMERS_BY_COUNTRY = WITH_MART + """
SELECT CAST(row_number() OVER (ORDER BY SUM(num_customers) DESC, customer_country) AS INTEGER)
         AS rank,
       customer_country AS country, CAST(SUM(num_customers) AS BIGINT) AS total_customers
FROM customers GROUP BY customer_country"""

CUSTOMER_SUMMARY = WITH_MART + """,
r AS (
  SELECT customer_country AS country, SUM(num_customers) AS total,
         row_number() OVER (ORDER BY SUM(num_customers) DESC, customer_country) AS rnk
  FROM customers GROUP BY customer_country)
SELECT CAST(COALESCE(SUM(total), 0) AS BIGINT) AS total_customers,
       CAST(COUNT(*) FILTER (WHERE total > 0) AS BIGINT) AS n_countries,
       MAX(CASE WHEN rnk = 1 THEN country END) AS top_1,
       MAX(CASE WHEN rnk = 2 THEN country END) AS top_2,
       MAX(CASE WHEN rnk = 3 THEN country END) AS top_3
FROM r"""

CUSTOMERS_BY_CHANNEL = WITH_MART + """,
w AS (
  SELECT customer_country,
         SUM(CASE WHEN channel = 'film' THEN num_customers ELSE 0 END) AS film,
         SUM(CASE WHEN channel = 'music' THEN num_customers ELSE 0 END) AS music
  FROM customers GROUP BY customer_country),
r AS (SELECT *, row_number() OVER (ORDER BY film + music DESC, customer_country) AS rnk FROM w)
SELECT CAST(rnk AS INTEGER) AS rank, customer_country AS country, CAST(film AS BIGINT) AS film,
       CAST(music AS BIGINT) AS music, CAST(film + music AS BIGINT) AS total
FROM r WHERE rnk <= 5"""

REVENUE_BY_CHANNEL_YEAR = WITH_MART + """,
yrs AS (SELECT DISTINCT year FROM sales),
chs AS (SELECT DISTINCT channel FROM sales),
cy AS (SELECT channel, year, SUM(total_revenue) AS rev FROM sales GROUP BY 1, 2)
SELECT c.channel, CAST(y.year AS INTEGER) AS year,
       CAST(COALESCE(cy.rev, 0) AS DECIMAL(22,2)) AS revenue,
       CAST(SUM(COALESCE(cy.rev, 0)) OVER (PARTITION BY c.channel) AS DECIMAL(22,2)) AS channel_total
FROM chs c CROSS JOIN yrs y LEFT JOIN cy ON cy.channel = c.channel AND cy.year = y.year"""

QUARTERLY_REVENUE_SERIES = WITH_MART + """
SELECT channel, CAST(year AS INTEGER) AS year, CAST(quarter AS INTEGER) AS quarter,
       CAST(year AS VARCHAR) || 'Q' || CAST(quarter AS VARCHAR) AS year_quarter,
       CAST(SUM(total_revenue) AS DECIMAL(22,2)) AS revenue
FROM sales GROUP BY channel, year, quarter"""

QUARTERLY_REVENUE_GROWTH = WITH_MART + """,
s AS (SELECT channel, year, quarter, SUM(total_revenue) AS rev FROM sales GROUP BY 1, 2, 3)
SELECT a.channel, CAST(a.year AS INTEGER) AS year, CAST(a.quarter AS INTEGER) AS quarter,
       CAST(a.rev AS DECIMAL(22,2)) AS revenue, CAST(b.rev AS DECIMAL(22,2)) AS previous_revenue,
       CASE WHEN b.rev <> 0 THEN (CAST(a.rev AS DOUBLE) - CAST(b.rev AS DOUBLE)) / CAST(b.rev AS DOUBLE)
       END AS growth
FROM s a LEFT JOIN s b ON a.channel = b.channel
  AND b.year * 4 + b.quarter = a.year * 4 + a.quarter - 1"""

REVENUE_ROLLUP_BY_PERIOD = WITH_MART + """
SELECT CASE WHEN GROUPING(year) = 1 THEN 'all' WHEN GROUPING(quarter) = 1 THEN 'year'
            WHEN GROUPING(channel) = 1 THEN 'quarter' ELSE 'channel' END AS level,
       CAST(year AS INTEGER) AS year, CAST(quarter AS INTEGER) AS quarter, channel,
       CAST(SUM(total_revenue) AS DECIMAL(22,2)) AS revenue, CAST(SUM(total_units) AS BIGINT) AS units
FROM sales GROUP BY ROLLUP (year, quarter, channel)"""

TOP_COUNTRIES_BY_UNITS = WITH_MART + """,
yrs AS (SELECT DISTINCT year FROM sales ORDER BY year DESC LIMIT 3),
u AS (SELECT store_country, SUM(total_units) AS units FROM sales
      WHERE year IN (SELECT year FROM yrs) GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY units DESC, store_country) AS rnk FROM u)
SELECT CAST(rnk AS INTEGER) AS rank, store_country AS country, CAST(units AS BIGINT) AS total_units
FROM r WHERE rnk <= 3"""

HEADLINE_METRICS = WITH_MART + """,
py AS (SELECT year, SUM(total_revenue) AS rev FROM sales GROUP BY 1),
best_y AS (SELECT year, rev FROM py ORDER BY rev DESC, year LIMIT 1),
pairs AS (SELECT year, store_country, SUM(total_revenue) AS rev FROM sales GROUP BY 1, 2),
bp AS (SELECT * FROM pairs ORDER BY rev DESC, year, store_country LIMIT 1),
ru AS (
  SELECT p.store_country, p.rev FROM pairs p JOIN bp ON p.year = bp.year
  ORDER BY p.rev DESC, p.store_country LIMIT 1 OFFSET 1),
cc AS (SELECT customer_country, SUM(num_customers) AS total FROM customers GROUP BY 1),
yrs AS (SELECT DISTINCT year FROM sales ORDER BY year DESC LIMIT 2)
SELECT CAST((SELECT year FROM best_y) AS INTEGER) AS best_year,
       CAST((SELECT rev FROM best_y) AS DECIMAL(22,2)) AS best_year_revenue,
       CAST((SELECT year FROM bp) AS INTEGER) AS pair_year,
       (SELECT store_country FROM bp) AS pair_country,
       CAST((SELECT rev FROM bp) AS DECIMAL(22,2)) AS pair_revenue,
       (SELECT store_country FROM ru) AS runner_up_country,
       CAST((SELECT rev FROM ru) AS DECIMAL(22,2)) AS runner_up_revenue,
       CAST((SELECT MIN(year) FROM sales) AS INTEGER) AS start_year,
       CAST((SELECT MAX(year) FROM sales) AS INTEGER) AS end_year,
       CAST((SELECT COALESCE(SUM(total), 0) FROM cc) AS BIGINT) AS total_customers,
       CAST((SELECT COUNT(*) FROM cc WHERE total > 0) AS BIGINT) AS n_countries,
       (SELECT customer_country FROM cc ORDER BY total DESC, customer_country LIMIT 1)
         AS top_customer_country,
       CAST((SELECT MAX(year) FROM yrs) AS INTEGER) AS latest_year,
       CAST((SELECT CASE WHEN COUNT(*) = 2 THEN MIN(year) END FROM yrs) AS INTEGER) AS previous_year"""

# ------------------------------------------------------------------ quality

CHECK_MART_PRIMARY_KEYS = WITH_MART + """,
k AS (
  SELECT 'dim_date' AS t, 'date_id' AS kc, COUNT(*) AS rc, COUNT(DISTINCT date_id) AS dk,
         (SELECT COUNT(*) FROM (SELECT date_id FROM dim_date GROUP BY 1 HAVING COUNT(*) > 1)) AS dup
  FROM dim_date
  UNION ALL SELECT 'dim_country', 'country_id', COUNT(*), COUNT(DISTINCT country_id), 0 FROM dim_country
  UNION ALL SELECT 'dim_channel', 'channel_id', COUNT(*), COUNT(DISTINCT channel_id), 0 FROM dim_channel
  UNION ALL SELECT 'fact_sales', 'fact_sales_id', COUNT(*), COUNT(DISTINCT fact_sales_id), 0 FROM fact_sales
  UNION ALL SELECT 'fact_customer', 'customer_country_id,channel_id', COUNT(*),
    COUNT(DISTINCT (customer_country_id, channel_id)), 0 FROM fact_customer
  UNION ALL SELECT 'dim_date', 'date_val', COUNT(*), COUNT(DISTINCT date_val), 0 FROM dim_date
  UNION ALL SELECT 'dim_country', 'country_name', COUNT(*), COUNT(DISTINCT country_name), 0 FROM dim_country
  UNION ALL SELECT 'dim_channel', 'channel', COUNT(*), COUNT(DISTINCT channel), 0 FROM dim_channel
  UNION ALL SELECT 'fact_sales', 'date_id,store_country_id,channel_id', COUNT(*),
    COUNT(DISTINCT (date_id, store_country_id, channel_id)), 0 FROM fact_sales)
SELECT t AS table_name, kc AS key_columns, CAST(rc AS BIGINT) AS row_count,
       CAST(dk AS BIGINT) AS distinct_keys, CAST(dup AS BIGINT) AS duplicated_keys
FROM k"""

CHECK_MART_FOREIGN_KEYS = WITH_MART + """
SELECT 'fact_sales.date_id' AS relation, CAST(COUNT(*) AS BIGINT) AS checked_rows,
       CAST(COUNT(*) FILTER (WHERE date_id NOT IN (SELECT date_id FROM dim_date)
                             OR date_id IS NULL) AS BIGINT) AS orphan_rows FROM fact_sales
UNION ALL SELECT 'fact_sales.store_country_id', COUNT(*), COUNT(*) FILTER (
  WHERE store_country_id NOT IN (SELECT country_id FROM dim_country) OR store_country_id IS NULL)
  FROM fact_sales
UNION ALL SELECT 'fact_sales.channel_id', COUNT(*), COUNT(*) FILTER (
  WHERE channel_id NOT IN (SELECT channel_id FROM dim_channel) OR channel_id IS NULL) FROM fact_sales
UNION ALL SELECT 'fact_customer.customer_country_id', COUNT(*), COUNT(*) FILTER (
  WHERE customer_country_id NOT IN (SELECT country_id FROM dim_country)
     OR customer_country_id IS NULL) FROM fact_customer
UNION ALL SELECT 'fact_customer.channel_id', COUNT(*), COUNT(*) FILTER (
  WHERE channel_id NOT IN (SELECT channel_id FROM dim_channel) OR channel_id IS NULL)
  FROM fact_customer"""

PREVIEW_SOURCE_TABLE = """
SELECT DISTINCT * FROM film_payment
WHERE payment_id IN (SELECT DISTINCT payment_id FROM film_payment ORDER BY payment_id LIMIT 5)"""

COUNTRY_SPELLING_CONFLICTS = """
WITH vals AS (
  SELECT country AS variant, 'film_country' AS source, COUNT(*) AS occurrences
  FROM film_country WHERE country IS NOT NULL AND country <> '' GROUP BY 1
  UNION ALL
  SELECT country, 'music_customers', COUNT(*)
  FROM music_customers WHERE country IS NOT NULL AND country <> '' GROUP BY 1
  UNION ALL
  SELECT billing_country, 'music_invoices', COUNT(DISTINCT invoice_id)
  FROM music_invoices WHERE billing_country IS NOT NULL AND billing_country <> '' GROUP BY 1),
keyed AS (SELECT *, lower(trim(nfc_normalize(variant))) AS norm_key FROM vals),
conflicted AS (SELECT norm_key FROM keyed GROUP BY 1 HAVING COUNT(DISTINCT variant) >= 2)
SELECT norm_key, variant, source, CAST(occurrences AS BIGINT) AS occurrences
FROM keyed WHERE norm_key IN (SELECT norm_key FROM conflicted)"""


def _duplicates(table: str, key: str) -> str:
    return f"""
SELECT '{table}' AS table_name, CAST(SUM(n) AS BIGINT) AS total_rows,
       CAST(COUNT(*) AS BIGINT) AS distinct_keys,
       CAST(COUNT(*) FILTER (WHERE n > 1) AS BIGINT) AS repeated_keys,
       CAST(SUM(n) - COUNT(*) AS BIGINT) AS surplus_rows,
       CAST(COUNT(*) FILTER (WHERE v > 1) AS BIGINT) AS conflicting_keys
FROM (SELECT {key}, COUNT(*) AS n,
             (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {table} x WHERE x.{key} = t.{key})) AS v
      FROM {table} t GROUP BY {key})"""


SOURCE_DUPLICATE_ROWS = "\nUNION ALL".join([
    _duplicates("film_payment", "payment_id"), _duplicates("film_rental", "rental_id"),
    _duplicates("film_customer", "customer_id"), _duplicates("music_invoices", "invoice_id"),
    _duplicates("music_invoice_items", "invoice_line_id"),
    _duplicates("music_customers", "customer_id")])


def _orphans(child: str, col: str, parent: str, child_key: str, parent_key: str) -> str:
    return f"""
SELECT '{child}.{col}' AS relation, CAST(COUNT(*) AS BIGINT) AS children,
       CAST(COUNT(*) FILTER (WHERE ref IS NULL) AS BIGINT) AS null_refs,
       CAST(COUNT(*) FILTER (WHERE ref IS NOT NULL AND ref NOT IN
            (SELECT {parent_key} FROM {parent} WHERE {parent_key} IS NOT NULL)) AS BIGINT)
         AS orphan_refs
FROM (SELECT DISTINCT {child_key}, {col} AS ref FROM {child})"""


SOURCE_ORPHAN_REFERENCES = "\nUNION ALL".join([
    _orphans("film_payment", "customer_id", "film_customer", "payment_id", "customer_id"),
    _orphans("film_payment", "staff_id", "film_staff", "payment_id", "staff_id"),
    _orphans("film_payment", "rental_id", "film_rental", "payment_id", "rental_id"),
    _orphans("film_rental", "inventory_id", "film_inventory", "rental_id", "inventory_id"),
    _orphans("film_rental", "customer_id", "film_customer", "rental_id", "customer_id"),
    _orphans("film_staff", "store_id", "film_store", "staff_id", "store_id"),
    _orphans("film_customer", "address_id", "film_address", "customer_id", "address_id"),
    _orphans("film_address", "city_id", "film_city", "address_id", "city_id"),
    _orphans("film_city", "country_id", "film_country", "city_id", "country_id"),
    _orphans("music_invoices", "customer_id", "music_customers", "invoice_id", "customer_id"),
    _orphans("music_invoice_items", "invoice_id", "music_invoices", "invoice_line_id",
             "invoice_id")])

UNPLACEABLE_SALES = "WITH" + ",".join([FILM_PAY, MUSIC_INV]) + """,
film_reason AS (
  SELECT p.amount,
    CASE WHEN p.payment_date IS NULL THEN 'no_date'
         WHEN st.staff_id IS NULL THEN 'no_staff'
         WHEN s.store_id IS NULL THEN 'no_store'
         WHEN a.address_id IS NULL OR ci.city_id IS NULL THEN 'no_address'
         WHEN co.country_id IS NULL THEN 'no_country' END AS reason
  FROM film_pay p
  LEFT JOIN film_staff st ON p.staff_id = st.staff_id
  LEFT JOIN film_store s ON st.store_id = s.store_id
  LEFT JOIN film_address a ON s.address_id = a.address_id
  LEFT JOIN film_city ci ON a.city_id = ci.city_id
  LEFT JOIN film_country co ON ci.country_id = co.country_id),
music_reason AS (
  SELECT i.total,
    CASE WHEN u.invoice_id IS NULL THEN 'no_lines'
         WHEN i.billing_country IS NULL OR i.billing_country = '' THEN 'no_country' END AS reason
  FROM music_inv i LEFT JOIN inv_units u ON i.invoice_id = u.invoice_id)
SELECT 'film' AS channel, reason, CAST(COUNT(*) AS BIGINT) AS sales,
       CAST(SUM(amount) AS DECIMAL(22,2)) AS revenue
FROM film_reason WHERE reason IS NOT NULL GROUP BY reason
UNION ALL
SELECT 'music', reason, COUNT(*), SUM(total) FROM music_reason WHERE reason IS NOT NULL
GROUP BY reason"""

INVOICE_TOTAL_MISMATCH = "WITH" + MUSIC_INV + """
SELECT i.invoice_id, i.total, CAST(u.line_total AS DECIMAL(22,2)) AS line_total,
       CAST(i.total - u.line_total AS DECIMAL(22,2)) AS difference
FROM music_inv i JOIN inv_units u ON i.invoice_id = u.invoice_id
WHERE i.total <> u.line_total"""

INVOICES_WITHOUT_LINES = "WITH" + MUSIC_INV + """
SELECT invoice_id, customer_id, CAST(invoice_date AS DATE) AS invoice_day, billing_country, total
FROM music_inv WHERE invoice_id NOT IN (SELECT invoice_id FROM music_invoice_items
                                        WHERE invoice_id IS NOT NULL)"""

# ---------------------------------------------------------------- customers

REGISTERED_VS_BUYING_CUSTOMERS = "WITH" + CUSTOMER_HOME + """
SELECT 'film' AS channel, country, CAST(COUNT(*) AS BIGINT) AS registered,
       CAST(COUNT(*) FILTER (WHERE customer_id IN (SELECT customer_id FROM film_payment))
            AS BIGINT) AS buying
FROM customer_home GROUP BY country
UNION ALL
SELECT 'music', country, COUNT(*),
       COUNT(*) FILTER (WHERE customer_id IN (SELECT customer_id FROM music_invoices))
FROM music_customers WHERE country IS NOT NULL AND country <> '' GROUP BY country"""

BILLING_VS_HOME_COUNTRY = "WITH" + MUSIC_INV + """
SELECT c.country AS home_country, i.billing_country, CAST(COUNT(*) AS BIGINT) AS invoices,
       CAST(SUM(i.total) AS DECIMAL(22,2)) AS revenue
FROM music_inv i JOIN music_customers c ON i.customer_id = c.customer_id
WHERE c.country IS DISTINCT FROM i.billing_country
GROUP BY 1, 2"""

TOP_CUSTOMERS_BY_REVENUE = "WITH" + ",".join([FILM_PAY, MUSIC_INV]) + """,
per AS (
  SELECT 'film' AS channel, customer_id, SUM(amount) AS revenue, COUNT(*) AS sales
  FROM film_pay GROUP BY customer_id
  UNION ALL
  SELECT 'music', customer_id, SUM(total), COUNT(*) FROM music_inv GROUP BY customer_id),
r AS (SELECT *, row_number() OVER (PARTITION BY channel ORDER BY revenue DESC, customer_id) AS rnk
      FROM per)
SELECT channel, CAST(rnk AS INTEGER) AS rank, customer_id, CAST(revenue AS DECIMAL(22,2)) AS revenue,
       CAST(sales AS BIGINT) AS sales
FROM r WHERE rnk <= 10"""

CUSTOMER_PURCHASE_PROFILE = "WITH" + ",".join([FILM_PAY, MUSIC_INV]) + """
SELECT 'film' AS channel, customer_id, MAX(CAST(payment_date AS DATE)) AS last_purchase,
       CAST(COUNT(*) AS BIGINT) AS purchases, CAST(SUM(amount) AS DECIMAL(22,2)) AS revenue
FROM film_pay WHERE payment_date IS NOT NULL GROUP BY customer_id
UNION ALL
SELECT 'music', customer_id, MAX(CAST(invoice_date AS DATE)), COUNT(*), SUM(total)
FROM music_inv GROUP BY customer_id"""

# ----------------------------------------------------------- reconciliation

_SOURCE_REVENUE = """
src_film AS (SELECT COALESCE(SUM(amount), 0) AS v FROM film_pay WHERE staff_id IS NOT NULL),
src_music AS (SELECT COALESCE(SUM(total), 0) AS v FROM music_inv)"""

RECONCILE_CUSTOMER_COUNT = WITH_MART + """,
s AS (SELECT (SELECT COUNT(*) FROM customer_home WHERE country = 'USA')
           + (SELECT COUNT(*) FROM music_customers WHERE country = 'USA') AS v),
m AS (SELECT COALESCE(SUM(num_customers), 0) AS v FROM customers WHERE customer_country = 'USA')
SELECT 'customer_count' AS check_name, 'USA' AS country, CAST(s.v AS BIGINT) AS source_value,
       CAST(m.v AS BIGINT) AS mart_value, CAST(abs(s.v - m.v) AS BIGINT) AS abs_diff,
       CASE WHEN s.v <> 0 THEN abs(s.v - m.v) / CAST(s.v AS DOUBLE) END AS rel_diff,
       CASE WHEN (s.v <> 0 AND abs(s.v - m.v) / CAST(s.v AS DOUBLE) <= 0.10)
              OR (s.v = 0 AND m.v = 0) THEN 'PASS' ELSE 'FAIL' END AS verdict
FROM s, m"""

RECONCILE_TOTAL_REVENUE = WITH_MART + "," + _SOURCE_REVENUE + """,
t AS (SELECT (SELECT v FROM src_film) + (SELECT v FROM src_music) AS s,
             (SELECT COALESCE(SUM(total_revenue), 0) FROM fact_sales) AS m)
SELECT 'total_revenue' AS check_name, CAST(s AS DECIMAL(22,2)) AS source_value,
       CAST(m AS DECIMAL(22,2)) AS mart_value, CAST(abs(s - m) AS DECIMAL(22,2)) AS abs_diff,
       CASE WHEN s <> 0 THEN CAST(abs(s - m) AS DOUBLE) / abs(CAST(s AS DOUBLE)) END AS rel_diff,
       CASE WHEN abs(s - m) <= 0.01 THEN 'PASS' ELSE 'FAIL' END AS verdict
FROM t"""

RECONCILE_CHANNEL_REVENUE = WITH_MART + "," + _SOURCE_REVENUE + """,
t AS (
  SELECT 'film' AS channel, (SELECT v FROM src_film) AS s,
         (SELECT COALESCE(SUM(total_revenue), 0) FROM fact_sales WHERE channel_id = 1) AS m
  UNION ALL
  SELECT 'music', (SELECT v FROM src_music),
         (SELECT COALESCE(SUM(total_revenue), 0) FROM fact_sales WHERE channel_id = 2))
SELECT 'channel_revenue' AS check_name, channel, CAST(s AS DECIMAL(22,2)) AS source_value,
       CAST(m AS DECIMAL(22,2)) AS mart_value, CAST(abs(s - m) AS DECIMAL(22,2)) AS abs_diff,
       CASE WHEN s <> 0 THEN CAST(abs(s - m) AS DOUBLE) / abs(CAST(s AS DOUBLE)) END AS rel_diff,
       CASE WHEN abs(s - m) <= 0.01 THEN 'PASS' ELSE 'FAIL' END AS verdict
FROM t"""

RECONCILE_TOP_YEAR_COUNTRY = WITH_MART + "," + ITEM_COUNTRY + """,
src_pairs AS (
  SELECT year(p.payment_date) AS year, ic.country, p.amount AS v
  FROM film_pay p JOIN item_country ic ON p.rental_id = ic.rental_id
  WHERE p.payment_date IS NOT NULL
  UNION ALL
  SELECT year(invoice_date), billing_country, total FROM music_inv
  WHERE billing_country IS NOT NULL AND billing_country <> ''),
sb AS (SELECT year, country, SUM(v) AS rev FROM src_pairs GROUP BY 1, 2
       ORDER BY rev DESC, year, country LIMIT 1),
mb AS (SELECT year, store_country AS country, SUM(total_revenue) AS rev FROM sales GROUP BY 1, 2
       ORDER BY rev DESC, year, country LIMIT 1)
SELECT 'top_year_country' AS check_name, CAST(sb.year AS INTEGER) AS source_year,
       sb.country AS source_country, CAST(sb.rev AS DECIMAL(22,2)) AS source_value,
       CAST(mb.year AS INTEGER) AS mart_year, mb.country AS mart_country,
       CAST(mb.rev AS DECIMAL(22,2)) AS mart_value,
       CAST(abs(sb.rev - mb.rev) AS DOUBLE) / CAST(sb.rev AS DOUBLE) AS rel_diff,
       CASE WHEN sb.year = mb.year AND sb.country = mb.country
             AND CAST(abs(sb.rev - mb.rev) AS DOUBLE) / CAST(sb.rev AS DOUBLE) <= 0.05
            THEN 'PASS' ELSE 'FAIL' END AS verdict
FROM sb, mb"""

RECONCILE_TOP_UNITS = WITH_MART + "," + ITEM_COUNTRY + """,
y AS (SELECT MAX(year) AS y FROM dim_date),
src_units AS (
  SELECT ic.country, COUNT(*) AS units
  FROM film_pay p JOIN item_country ic ON p.rental_id = ic.rental_id, y
  WHERE p.payment_date IS NOT NULL AND year(p.payment_date) = y.y AND month(p.payment_date) <= 3
  GROUP BY 1
  UNION ALL
  SELECT i.billing_country, SUM(u.units)
  FROM music_inv i JOIN inv_units u ON i.invoice_id = u.invoice_id, y
  WHERE year(i.invoice_date) = y.y AND month(i.invoice_date) <= 3
    AND i.billing_country IS NOT NULL AND i.billing_country <> ''
  GROUP BY 1),
sb AS (SELECT country, SUM(units) AS units FROM src_units GROUP BY 1
       ORDER BY units DESC, country LIMIT 1),
mb AS (SELECT store_country AS country, SUM(total_units) AS units FROM sales, y
       WHERE year = y.y AND quarter = 1 GROUP BY 1 ORDER BY units DESC, country LIMIT 1)
SELECT 'top_units' AS check_name, CAST(y.y AS INTEGER) AS period_year, sb.country AS source_country,
       CAST(sb.units AS BIGINT) AS source_value, mb.country AS mart_country,
       CAST(mb.units AS BIGINT) AS mart_value, CAST(abs(sb.units - mb.units) AS BIGINT) AS abs_diff,
       CASE WHEN upper(sb.country) = upper(mb.country) AND abs(sb.units - mb.units) <= 1
            THEN 'PASS' ELSE 'FAIL' END AS verdict
FROM y, sb, mb"""

RECONCILE_DAILY_REVENUE = WITH_MART + """,
s AS (SELECT CAST(payment_date AS DATE) AS d, SUM(amount) AS v FROM film_pay
      WHERE payment_date IS NOT NULL GROUP BY 1),
m AS (SELECT date_val AS d, SUM(total_revenue) AS v FROM sales WHERE channel = 'film' GROUP BY 1)
SELECT COALESCE(s.d, m.d) AS sale_day, CAST(s.v AS DECIMAL(22,2)) AS source_value,
       CAST(m.v AS DECIMAL(22,2)) AS mart_value,
       CAST(abs(COALESCE(s.v, 0) - COALESCE(m.v, 0)) AS DECIMAL(22,2)) AS abs_diff
FROM s FULL JOIN m ON s.d = m.d
WHERE abs(COALESCE(s.v, 0) - COALESCE(m.v, 0)) > 0.01"""

ATTRIBUTION_PATH_COMPARISON = "WITH" + ",".join([FILM_PAY, STAFF_COUNTRY, ITEM_COUNTRY]) + """,
staff AS (SELECT year(p.payment_date) AS year, sc.country, SUM(p.amount) AS v
          FROM film_pay p JOIN staff_country sc ON p.staff_id = sc.staff_id
          WHERE p.payment_date IS NOT NULL GROUP BY 1, 2),
item AS (SELECT year(p.payment_date) AS year, ic.country, SUM(p.amount) AS v
         FROM film_pay p JOIN item_country ic ON p.rental_id = ic.rental_id
         WHERE p.payment_date IS NOT NULL GROUP BY 1, 2)
SELECT CAST(COALESCE(s.year, i.year) AS INTEGER) AS year, COALESCE(s.country, i.country) AS country,
       CAST(COALESCE(s.v, 0) AS DECIMAL(22,2)) AS staff_path_revenue,
       CAST(COALESCE(i.v, 0) AS DECIMAL(22,2)) AS item_path_revenue,
       CAST(COALESCE(s.v, 0) - COALESCE(i.v, 0) AS DECIMAL(22,2)) AS difference
FROM staff s FULL JOIN item i ON s.year = i.year AND s.country = i.country"""

# -------------------------------------------------------------- incremental

LATE_ARRIVING_PAYMENTS = "WITH" + ",".join([FILM_PAY, STAFF_COUNTRY]) + """
SELECT CAST(p.payment_date AS DATE) AS sale_day, sc.country AS store_country,
       CAST(COUNT(*) AS BIGINT) AS late_payments, CAST(SUM(p.amount) AS DECIMAL(22,2)) AS late_revenue
FROM film_pay p LEFT JOIN staff_country sc ON p.staff_id = sc.staff_id
WHERE p.last_update >= TIMESTAMP '2025-07-01 00:00:00'
  AND p.payment_date < TIMESTAMP '2025-07-01 00:00:00'
GROUP BY 1, 2"""

MERGE_LATE_SALES_INTO_MART = WITH_MART + """
SELECT d.date_val, c.country_name AS store_country, ch.channel, f.total_revenue, f.average_revenue,
       f.total_units, f.average_units, f.num_customers, f.min_units, f.max_units
FROM fact_sales f JOIN dim_date d ON f.date_id = d.date_id
JOIN dim_country c ON f.store_country_id = c.country_id
JOIN dim_channel ch ON f.channel_id = ch.channel_id"""

REFRESH_SALES_MART = WITH_MART + """
SELECT 'dim_country' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM dim_country
UNION ALL SELECT 'dim_date', COUNT(*) FROM dim_date
UNION ALL SELECT 'dim_channel', COUNT(*) FROM dim_channel
UNION ALL SELECT 'fact_sales', COUNT(*) FROM fact_sales
UNION ALL SELECT 'fact_customer', COUNT(*) FROM fact_customer"""

# ------------------------------------------------------- more report views

FORMATTED_TOP_COUNTRIES = f"""
SELECT rank, country, first_year, second_year,
       '$' || format('{{:,}}', CAST(round_even(revenue_first_year, 0) AS BIGINT))
         AS revenue_first_year,
       '$' || format('{{:,}}', CAST(round_even(revenue_second_year, 0) AS BIGINT))
         AS revenue_second_year,
       '$' || format('{{:,}}', CAST(round_even(total_revenue, 0) AS BIGINT)) AS total_revenue
FROM ({TOP_COUNTRIES_RECENT_YEARS}) t"""


def _rule(table: str, column: str, rule: str, broken: str) -> str:
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, '{rule}' AS rule, "
            f"CAST(COUNT(*) FILTER (WHERE {broken}) AS BIGINT) AS violations FROM {table}")


_NOT_NULL = [("dim_date", "date_id"), ("dim_date", "date_val"), ("dim_country", "country_id"),
             ("dim_country", "country_name"), ("dim_channel", "channel_id"),
             ("dim_channel", "channel"), ("fact_sales", "fact_sales_id"),
             ("fact_sales", "date_id"), ("fact_sales", "store_country_id"),
             ("fact_sales", "channel_id"), ("fact_customer", "customer_country_id"),
             ("fact_customer", "channel_id"), ("fact_customer", "num_customers")]
_MAX_LENGTH = [("dim_date", "month_name", 15), ("dim_country", "country_name", 100),
               ("dim_channel", "channel", 20)]
_BELOW = [("fact_sales", "total_revenue", "100000000"), ("fact_sales", "average_revenue",
                                                         "10000000000"),
          ("fact_sales", "average_units", "10000000000")]
_AT_MOST = [("fact_sales", "total_units"), ("fact_sales", "num_customers"),
            ("fact_sales", "min_units"), ("fact_sales", "max_units"),
            ("fact_customer", "num_customers")]

VALIDATE_MART_COLUMNS = WITH_MART + "\nUNION ALL\n".join(
    [_rule(t, c, "not_null", f"{c} IS NULL") for t, c in _NOT_NULL]
    + [_rule(t, c, "max_length", f"length({c}) > {n}") for t, c, n in _MAX_LENGTH]
    + [_rule(t, c, "width", f"abs({c}) >= {b}") for t, c, b in _BELOW]
    + [_rule(t, c, "width", f"abs({c}) > 2147483647") for t, c in _AT_MOST])

RECONCILIATION_SUITE = f"""
SELECT check_name, CAST(NULL AS VARCHAR) AS channel, verdict FROM ({RECONCILE_CUSTOMER_COUNT}) a
UNION ALL
SELECT check_name, NULL, verdict FROM ({RECONCILE_TOTAL_REVENUE}) b
UNION ALL
SELECT check_name, channel, verdict FROM ({RECONCILE_CHANNEL_REVENUE}) c
UNION ALL
SELECT check_name, NULL, verdict FROM ({RECONCILE_TOP_YEAR_COUNTRY}) d
UNION ALL
SELECT check_name, NULL, verdict FROM ({RECONCILE_TOP_UNITS}) e"""

UNITS_MATRIX = WITH_MART + f""",
yrs AS (SELECT year, row_number() OVER (ORDER BY year) AS pos,
               COUNT(*) OVER () AS n_years
        FROM (SELECT DISTINCT year FROM sales ORDER BY year DESC LIMIT 3) y),
top AS (
  SELECT store_country FROM sales WHERE year IN (SELECT year FROM yrs)
  GROUP BY store_country ORDER BY SUM(total_units) DESC, store_country LIMIT 3),
qs AS (
  SELECT DISTINCT s.store_country, s.quarter FROM sales s
  WHERE s.year IN (SELECT year FROM yrs) AND s.store_country IN (SELECT store_country FROM top)),
cells AS (
  SELECT q.store_country, q.quarter, y.year, y.pos, y.n_years,
         COALESCE((SELECT SUM(total_units) FROM sales s WHERE s.store_country = q.store_country
                   AND s.quarter = q.quarter AND s.year = y.year), 0) AS units
  FROM qs q CROSS JOIN yrs y),
qrow AS (
  SELECT store_country, quarter, MAX(n_years) AS n, SUM(units) AS total,
         {half_even('SUM(units)', 'MAX(n_years)')} AS average
  FROM cells GROUP BY 1, 2),
ycol AS (SELECT store_country, year, SUM(units) AS total, COUNT(*) AS nq FROM cells GROUP BY 1, 2),
ctry AS (
  SELECT store_country, MAX(n) AS n, SUM(total) AS total, SUM(average) AS avg_sum,
         COUNT(*) AS nq FROM qrow GROUP BY 1)
SELECT store_country AS country, 'Q' || CAST(quarter AS VARCHAR) AS row_label,
       CAST(year AS VARCHAR) AS column_label, CAST(units AS BIGINT) AS units FROM cells
UNION ALL SELECT store_country, 'Q' || CAST(quarter AS VARCHAR), 'Total', CAST(total AS BIGINT)
  FROM qrow
UNION ALL SELECT store_country, 'Q' || CAST(quarter AS VARCHAR), 'Average', CAST(average AS BIGINT)
  FROM qrow
UNION ALL SELECT store_country, 'Total', CAST(year AS VARCHAR), CAST(total AS BIGINT) FROM ycol
UNION ALL SELECT store_country, 'Average', CAST(year AS VARCHAR),
  CAST({half_even('total', 'nq')} AS BIGINT) FROM ycol
UNION ALL SELECT store_country, 'Total', 'Total', CAST(total AS BIGINT) FROM ctry
UNION ALL SELECT store_country, 'Total', 'Average', CAST({half_even('total', 'n')} AS BIGINT)
  FROM ctry
UNION ALL SELECT store_country, 'Average', 'Total', CAST({half_even('total', 'nq')} AS BIGINT)
  FROM ctry
UNION ALL SELECT store_country, 'Average', 'Average', CAST({half_even('avg_sum', 'nq')} AS BIGINT)
  FROM ctry"""

DISTINCT_CUSTOMERS_BY_PERIOD = "WITH" + ",".join([FILM_PAY, STAFF_COUNTRY, MUSIC_INV]) + PERIODS_SQL

# Query name -> reference SQL, for the queries whose result SQL can state.
BY_QUERY: dict[str, str] = {
    "ingest_film_payments": INGEST_FILM_PAYMENTS,
    "ingest_music_invoices": INGEST_MUSIC_INVOICES,
    "daily_sales_film": DAILY_SALES_FILM,
    "daily_sales_music": DAILY_SALES_MUSIC,
    "customers_by_home_country_film": CUSTOMERS_BY_HOME_COUNTRY_FILM,
    "customers_by_home_country_music": CUSTOMERS_BY_HOME_COUNTRY_MUSIC,
    "build_dim_country": BUILD_DIM_COUNTRY,
    "build_dim_date": BUILD_DIM_DATE,
    "build_fact_sales": BUILD_FACT_SALES,
    "build_fact_customer": BUILD_FACT_CUSTOMER,
    "denormalize_sales": DENORMALIZE_SALES,
    "denormalize_customers": DENORMALIZE_CUSTOMERS,
    "best_year": BEST_YEAR,
    "best_year_country": BEST_YEAR_COUNTRY,
    "runner_up_country": RUNNER_UP_COUNTRY,
    "year_range": YEAR_RANGE,
    "top_countries_recent_years": TOP_COUNTRIES_RECENT_YEARS,
    "quarterly_revenue_by_country": QUARTERLY_REVENUE_BY_COUNTRY,
    "customers_by_country": CUSTOMERS_BY_COUNTRY,
    "customer_summary": CUSTOMER_SUMMARY,
    "customers_by_channel": CUSTOMERS_BY_CHANNEL,
    "revenue_by_channel_year": REVENUE_BY_CHANNEL_YEAR,
    "quarterly_revenue_series": QUARTERLY_REVENUE_SERIES,
    "quarterly_revenue_growth": QUARTERLY_REVENUE_GROWTH,
    "revenue_rollup_by_period": REVENUE_ROLLUP_BY_PERIOD,
    "top_countries_by_units": TOP_COUNTRIES_BY_UNITS,
    "headline_metrics": HEADLINE_METRICS,
    "check_mart_primary_keys": CHECK_MART_PRIMARY_KEYS,
    "check_mart_foreign_keys": CHECK_MART_FOREIGN_KEYS,
    "preview_source_table": PREVIEW_SOURCE_TABLE,
    "country_spelling_conflicts": COUNTRY_SPELLING_CONFLICTS,
    "source_duplicate_rows": SOURCE_DUPLICATE_ROWS,
    "source_orphan_references": SOURCE_ORPHAN_REFERENCES,
    "unplaceable_sales": UNPLACEABLE_SALES,
    "invoice_total_mismatch": INVOICE_TOTAL_MISMATCH,
    "invoices_without_lines": INVOICES_WITHOUT_LINES,
    "registered_vs_buying_customers": REGISTERED_VS_BUYING_CUSTOMERS,
    "billing_vs_home_country": BILLING_VS_HOME_COUNTRY,
    "top_customers_by_revenue": TOP_CUSTOMERS_BY_REVENUE,
    "customer_purchase_profile": CUSTOMER_PURCHASE_PROFILE,
    "reconcile_customer_count": RECONCILE_CUSTOMER_COUNT,
    "reconcile_total_revenue": RECONCILE_TOTAL_REVENUE,
    "reconcile_channel_revenue": RECONCILE_CHANNEL_REVENUE,
    "reconcile_top_year_country": RECONCILE_TOP_YEAR_COUNTRY,
    "reconcile_top_units": RECONCILE_TOP_UNITS,
    "reconcile_daily_revenue": RECONCILE_DAILY_REVENUE,
    "attribution_path_comparison": ATTRIBUTION_PATH_COMPARISON,
    "late_arriving_payments": LATE_ARRIVING_PAYMENTS,
    "merge_late_sales_into_mart": MERGE_LATE_SALES_INTO_MART,
    "refresh_sales_mart": REFRESH_SALES_MART,
    "formatted_top_countries": FORMATTED_TOP_COUNTRIES,
    "validate_mart_columns": VALIDATE_MART_COLUMNS,
    "reconciliation_suite": RECONCILIATION_SUITE,
    "units_matrix": UNITS_MATRIX,
    "distinct_customers_by_period": DISTINCT_CUSTOMERS_BY_PERIOD,
    "place_payments_without_rental": LATEST_RENTAL_SQL,
    "cross_store_revenue": CROSS_STORE_SQL,
    "profile_sources": PROFILE_SQL,
}
