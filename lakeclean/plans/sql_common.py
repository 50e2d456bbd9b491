"""Reference SQL (DuckDB dialect) for the cleaned views, used to test the Spark queries.

Each query module builds its reference statement from these views with ``with_views``.
The raw tables are expected as views under their table names. The expressions restate the
cleaning rules independently of the Spark code in plain SQL.
"""

from __future__ import annotations

WS = "' ' || chr(9) || chr(13) || chr(10) || chr(12) || chr(11)"


def txt(x: str) -> str:
    """Trimmed text, blank as NULL."""
    return f"nullif(trim({x}, {WS}), '')"


def as_long(x: str, typ: str = "BIGINT") -> str:
    t = txt(x)
    return f"(CASE WHEN regexp_matches({t}, '^[+-]?[0-9]+$') THEN TRY_CAST({t} AS {typ}) END)"


def as_money(x: str) -> str:
    t = txt(x)
    head = f"regexp_extract({t}, '^([+-]?[0-9]+(\\.[0-9]{{0,3}})?)', 1)"
    return (f"(CASE WHEN regexp_matches({t}, '^[+-]?[0-9]+(\\.[0-9]+)?$') "
            f"THEN TRY_CAST(round(TRY_CAST({head} AS DECIMAL(38,3)), 2) AS DECIMAL(18,2)) END)")


def as_date(x: str) -> str:
    t = txt(x)
    head = f"nullif(regexp_extract({t}, '^([0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}})([^0-9]|$)', 1), '')"
    return f"TRY_CAST(try_strptime({head}, '%Y-%m-%d') AS DATE)"


PRODUCTS_VIEW = f"""
pm_trim AS (
  SELECT DISTINCT {txt('prd_id')} AS prd_id, {txt('prd_key')} AS prd_key, {txt('prd_nm')} AS prd_nm,
         {txt('prd_cost')} AS prd_cost, {txt('prd_line')} AS prd_line, {txt('prd_start_dt')} AS prd_start_dt,
         {txt('prd_end_dt')} AS prd_end_dt
  FROM erp_product_master),
pm_typed AS (
  SELECT {as_long('prd_id')} AS product_id, prd_key AS product_key, prd_nm AS product_name,
         {as_money('prd_cost')} AS cost,
         CASE upper(prd_line) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road' WHEN 'T' THEN 'Touring'
              WHEN 'S' THEN 'Other' ELSE 'Unknown' END AS product_line,
         {as_date('prd_start_dt')} AS start_date, {as_date('prd_end_dt')} AS end_parsed, prd_end_dt AS raw_end
  FROM pm_trim),
pm_one AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY product_key, start_date
                 ORDER BY product_id DESC NULLS LAST, product_name, cost, raw_end) AS rn FROM pm_typed) WHERE rn = 1),
pm_next AS (
  SELECT *, CASE WHEN start_date IS NOT NULL THEN lead(start_date) OVER (
              PARTITION BY product_key, start_date IS NULL ORDER BY start_date, product_id) END AS next_start
  FROM pm_one),
products AS (
  SELECT product_id, product_key,
         nullif(replace(substr(product_key, 1, 5), '-', '_'), '') AS category_id,
         nullif(substr(product_key, 7), '') AS product_number,
         product_name, cost, product_line, start_date,
         CASE status WHEN 'source' THEN end_parsed WHEN 'derived' THEN next_start - INTERVAL 1 DAY END::DATE AS end_date,
         status AS end_status, status = 'open' AS is_current
  FROM (SELECT *, CASE WHEN start_date IS NULL THEN 'unknown'
                       WHEN end_parsed IS NOT NULL AND end_parsed >= start_date
                            AND (next_start IS NULL OR end_parsed < next_start) THEN 'source'
                       WHEN next_start IS NOT NULL THEN 'derived'
                       WHEN raw_end IS NULL THEN 'open' ELSE 'unknown' END AS status FROM pm_next))"""

CATEGORIES_VIEW = f"""
categories AS (
  SELECT category_id, category, subcategory, needs_maintenance FROM (
    SELECT {txt('ID')} AS category_id, {txt('CAT')} AS category, {txt('SUBCAT')} AS subcategory,
           CASE upper({txt('MAINTENANCE')}) WHEN 'YES' THEN true WHEN 'NO' THEN false END AS needs_maintenance,
           row_number() OVER (PARTITION BY {txt('ID')} ORDER BY {txt('CAT')} NULLS LAST, {txt('SUBCAT')} NULLS LAST,
                              MAINTENANCE NULLS LAST) AS rn
    FROM erp_product_categories WHERE {txt('ID')} IS NOT NULL) WHERE rn = 1)"""

CUSTOMERS_VIEW = f"""
cm_typed AS (
  SELECT {as_long('customer_id')} AS customer_id, {txt('customer_name')} AS customer_name,
         upper({txt('segment')}) AS segment, {as_money('account_balance')} AS account_balance,
         {as_date('updated_date')} AS updated_date
  FROM crm_customer_master),
customers AS (
  SELECT customer_id, customer_name, segment, account_balance, updated_date FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_date DESC NULLS LAST,
           account_balance DESC NULLS LAST, customer_name NULLS LAST, segment NULLS LAST) AS rn
    FROM cm_typed WHERE customer_id IS NOT NULL) WHERE rn = 1)"""

DEMOGRAPHICS_VIEW = f"""
demographics AS (
  SELECT DISTINCT {as_long('customer_id')} AS customer_id,
         CASE WHEN {as_date('birth_date')} <= DATE '2025-01-01' THEN {as_date('birth_date')} END AS birth_date,
         CASE upper({txt('gender')}) WHEN 'M' THEN 'Male' WHEN 'MALE' THEN 'Male' WHEN 'F' THEN 'Female'
              WHEN 'FEMALE' THEN 'Female' ELSE 'Unknown' END AS gender
  FROM crm_customer_demographics)"""

LOCATIONS_VIEW = f"""
loc_typed AS (
  SELECT {as_long('customer_id')} AS customer_id, upper({txt('country')}) AS country, upper({txt('region')}) AS region
  FROM crm_customer_locations),
locations AS (
  SELECT DISTINCT l.customer_id, coalesce(a.country, l.country) AS country, l.region
  FROM loc_typed l LEFT JOIN country_aliases a ON l.country = a.alias)"""

SALES_VIEW = f"""
sales_typed AS (
  SELECT order_id AS raw_order_id, line_number AS raw_line_number, customer_id AS raw_customer_id,
         product_number AS raw_product_number, order_date AS raw_order_date, ship_date AS raw_ship_date,
         quantity AS raw_quantity, unit_price AS raw_unit_price, amount AS raw_amount, channel AS raw_channel,
         {as_long('order_id')} AS order_id, {as_long('line_number', 'INTEGER')} AS line_number,
         {as_long('customer_id')} AS customer_id, {txt('product_number')} AS product_number,
         {as_date('order_date')} AS order_date, {as_date('ship_date')} AS ship_date,
         {as_long('quantity', 'INTEGER')} AS quantity, {as_money('unit_price')} AS unit_price,
         {as_money('amount')} AS amount, lower({txt('channel')}) AS channel, source_file, landed_at
  FROM erp_sales_transactions),
sales_tagged AS (
  SELECT *, list_filter([
      CASE WHEN customer_id IS NULL THEN 'missing_customer' END,
      CASE WHEN order_date IS NULL THEN 'bad_order_date' END,
      CASE WHEN ship_date IS NOT NULL AND order_date IS NOT NULL AND ship_date < order_date THEN 'ship_before_order' END,
      CASE WHEN coalesce(quantity > 0, false) = false THEN 'bad_quantity' END,
      CASE WHEN amount IS NULL THEN 'bad_amount' END], lambda x: x IS NOT NULL) AS reject_reasons
  FROM sales_typed),
clean_sales AS (
  SELECT order_id, line_number, customer_id, product_number, order_date, ship_date, quantity, unit_price, amount,
         channel, source_file, landed_at FROM sales_tagged WHERE len(reject_reasons) = 0),
rejects AS (
  SELECT raw_order_id AS order_id, raw_line_number AS line_number, raw_customer_id AS customer_id,
         raw_product_number AS product_number, raw_order_date AS order_date, raw_ship_date AS ship_date,
         raw_quantity AS quantity, raw_unit_price AS unit_price, raw_amount AS amount, raw_channel AS channel,
         source_file, landed_at, reject_reasons FROM sales_tagged WHERE len(reject_reasons) > 0),
lines AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, count(DISTINCT landed_at) OVER (PARTITION BY order_id, line_number)::INTEGER AS versions,
           row_number() OVER (PARTITION BY order_id, line_number ORDER BY landed_at DESC, source_file DESC) AS rn
    FROM clean_sales) WHERE rn = 1)"""

LOOKUPS_VIEW = """
product_category AS (
  SELECT p.product_number, p.category_id, coalesce(c.category, 'Unmatched') AS category
  FROM (SELECT product_number, min(category_id) AS category_id FROM products
        WHERE product_number IS NOT NULL GROUP BY product_number) p
  LEFT JOIN categories c ON p.category_id = c.category_id),
lines_cat AS (
  SELECT l.*, coalesce(pc.category, 'Unmatched') AS category
  FROM lines l LEFT JOIN product_category pc ON l.product_number = pc.product_number),
customer_location AS (
  SELECT customer_id, country, region FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY country NULLS LAST, region NULLS LAST) AS rn
    FROM locations WHERE customer_id IS NOT NULL) WHERE rn = 1),
customer_demographic AS (
  SELECT customer_id, birth_date, gender FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY birth_date NULLS LAST, gender NULLS LAST) AS rn
    FROM demographics WHERE customer_id IS NOT NULL) WHERE rn = 1),
customer_360 AS (
  SELECT c.customer_id, c.customer_name, c.segment, c.account_balance, d.birth_date,
         CASE WHEN d.birth_date IS NOT NULL THEN
           (2025 - year(d.birth_date) - CASE WHEN month(d.birth_date) > 1 OR day(d.birth_date) > 1 THEN 1 ELSE 0 END)::INTEGER
         END AS age_years,
         coalesce(d.gender, 'Unknown') AS gender, l.country, l.region
  FROM customers c LEFT JOIN customer_demographic d USING (customer_id) LEFT JOIN customer_location l USING (customer_id)),
lines_version AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT l.*, v.product_id, v.category_id, v.cost,
           row_number() OVER (PARTITION BY l.order_id, l.line_number
                              ORDER BY v.start_date DESC NULLS LAST, v.product_id DESC NULLS LAST) AS rn
    FROM lines l LEFT JOIN products v ON v.product_number = l.product_number AND v.start_date IS NOT NULL
         AND v.start_date <= l.order_date AND (v.end_date IS NULL OR v.end_date >= l.order_date)) WHERE rn = 1)"""

ALL_VIEWS = ",".join([PRODUCTS_VIEW, CATEGORIES_VIEW, CUSTOMERS_VIEW, DEMOGRAPHICS_VIEW, LOCATIONS_VIEW,
                      SALES_VIEW, LOOKUPS_VIEW])


def with_views(select: str, more: str = "") -> str:
    """A complete statement: every cleaned view as a CTE, those of ``more``, then ``select``."""
    return f"WITH {ALL_VIEWS}{more and ','}{more}\n{select}"
