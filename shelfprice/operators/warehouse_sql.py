"""Plain SQL statements of the warehouse tables, for checking the Spark plans.

Each constant states one table the way a warehouse SQL model would, over
views named like the stored tables (raw_observations, source_catalog,
category_mapping, currency_rates); the two marts at the end read the tables
they derive from by name as well.  They are written for DuckDB, with calendar
dates taken in UTC; tests run them side by side with the DataFrame jobs.
Exact decimal means and medians are computed in whole cents so that no
floating point enters the rounding.
"""

from __future__ import annotations

# Title case with a new word after every character that is not a letter or digit.
_TITLE_CASE = (
    "array_to_string(list_transform(range(1, length({c}) + 1), lambda i: CASE "
    "WHEN i = 1 OR NOT regexp_matches(substr({c}, i - 1, 1), '[\\pL\\pN]') "
    "THEN upper(substr({c}, i, 1)) ELSE lower(substr({c}, i, 1)) END), '')"
)

STAGE_OBSERVATIONS_SQL = """
SELECT
  record_hash AS observation_id, source, source_product_id, product_name, brand,
  lower(trim(category, ' ')) AS source_category,
  CASE source WHEN 'api' THEN 'api' WHEN 'web' THEN 'web'
    WHEN 'dataset' THEN json_extract_string(raw_payload, '$.source') END AS retailer,
  price, currency, availability, rating,
  CASE WHEN source = 'api' AND json_valid(raw_payload)
        AND json_type(raw_payload, '$.stock') IN ('BIGINT', 'UBIGINT')
    THEN TRY_CAST(json_extract_string(raw_payload, '$.stock') AS INTEGER) END AS stock_quantity,
  CASE WHEN source = 'api' AND json_valid(raw_payload)
        AND json_type(raw_payload, '$.discountPercentage') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
    THEN TRY_CAST(ROUND(TRY_CAST(json_extract_string(raw_payload, '$.discountPercentage')
                                 AS DECIMAL(38, 10)), 2) AS DECIMAL(5, 2)) END AS discount_pct,
  CASE WHEN source = 'api' AND json_valid(raw_payload)
    THEN json_extract_string(raw_payload, '$.sku') END AS sku,
  product_url, observed_at, loaded_at, source_run_id, pipeline_run_id
FROM raw_observations
"""

CONFORM_OBSERVATIONS_SQL = f"""
WITH staged AS ({STAGE_OBSERVATIONS_SQL}),
canon AS (
  SELECT source, source_category, any_value(canonical_category) AS canonical_category
  FROM category_mapping GROUP BY source, source_category),
fx AS (SELECT currency, any_value(usd_rate) AS usd_rate FROM currency_rates GROUP BY currency)
SELECT
  s.observation_id, md5(s.source || '|' || s.source_product_id) AS product_key,
  s.source, s.source_product_id, s.product_name, s.brand, s.source_category,
  COALESCE(c.canonical_category, {_TITLE_CASE.format(c='s.source_category')}, 'Uncategorised') AS category,
  s.retailer, s.price, s.currency,
  CAST(ROUND(s.price * fx.usd_rate, 2) AS DECIMAL(18, 2)) AS price_usd,
  s.availability, COALESCE(s.availability IN ('in_stock', 'low_stock'), false) AS is_available,
  s.rating, s.stock_quantity, s.discount_pct, s.product_url, s.observed_at,
  CAST(timezone('UTC', s.observed_at) AS DATE) AS observed_date, s.loaded_at, s.source_run_id, s.pipeline_run_id
FROM staged s
LEFT JOIN canon c ON c.source = s.source AND c.source_category = s.source_category
LEFT JOIN fx ON fx.currency = s.currency
"""

PRICE_FACTS_SQL = f"""
SELECT observation_id, product_key, source, observed_at, observed_date, price, currency,
       price_usd, availability, is_available, rating, stock_quantity, discount_pct, loaded_at,
       source_run_id, pipeline_run_id
FROM ({CONFORM_OBSERVATIONS_SQL})
"""

# p / q rounded half away from zero to the places of {unit} (such as 0.01), in
# integer arithmetic: sign * floor((2|p| + |q| * unit) / (2|q| * unit)) * unit.
_ROUND_RATIO = (
    "(CAST(sign({p}) * sign({q}) * ((2 * abs(CAST({p} AS HUGEINT)) * CAST(1 / {unit} AS HUGEINT)"
    " + abs({q})) // (2 * abs({q}))) AS DECIMAL(38, 0)) * {unit})"
)


def _cent_mean(c: str) -> str:
    """Exact mean of a two-place decimal column, rounded to two places."""
    return _ROUND_RATIO.format(p=f"sum(CAST({c} * 100 AS BIGINT))", q=f"(count({c}) * 100)", unit="0.01")


PRICE_STATISTICS_SQL = f"""
SELECT product_key, min(price) AS min_price, max(price) AS max_price,
       CAST({_cent_mean('price')} AS DECIMAL(12, 2)) AS avg_price,
       count(*) AS observation_count
FROM ({PRICE_FACTS_SQL}) GROUP BY product_key
"""

PRICE_CHANGES_SQL = f"""
SELECT observation_id, product_key, observed_at, loaded_at, price, price_usd,
  lag(price) OVER (PARTITION BY product_key
                   ORDER BY observed_at, loaded_at, observation_id DESC) AS previous_price,
  row_number() OVER (PARTITION BY product_key
                     ORDER BY observed_at DESC, loaded_at DESC, observation_id ASC) AS recency_rank
FROM ({PRICE_FACTS_SQL})
"""

# Over the view product_latest.
CATEGORY_METRICS_SQL = f"""
WITH ordered AS (
  SELECT category, CAST(price_usd * 100 AS BIGINT) AS cents,
         row_number() OVER (PARTITION BY category ORDER BY price_usd) AS i,
         count(*) OVER (PARTITION BY category) AS n
  FROM product_latest WHERE price_usd IS NOT NULL),
medians AS (
  SELECT category,
    CAST(sign(sum(cents)) * ((abs(sum(cents)) + count(*) - 1) // count(*)) AS DECIMAL(38, 0)) AS two_mid
  FROM ordered WHERE i IN ((n + 1) // 2, n // 2 + 1) GROUP BY category)
SELECT l.category, count(*) AS product_count, count(DISTINCT l.source) AS source_count,
  array_to_string(list_sort(list_distinct(list(l.source))), ', ') AS sources,
  count(DISTINCT l.brand) AS brand_count,
  CAST({_cent_mean('l.price_usd')} AS DECIMAL(18, 2)) AS avg_price_usd,
  CAST(any_value(m.two_mid) * 0.01 AS DECIMAL(18, 2)) AS median_price_usd,
  min(l.price_usd) AS min_price_usd, max(l.price_usd) AS max_price_usd,
  CAST({_ROUND_RATIO.format(p='count(*) FILTER (WHERE l.is_available)', q='count(*)', unit='0.0001')}
       AS DECIMAL(5, 4)) AS availability_ratio,
  CAST({_cent_mean('l.rating')} AS DECIMAL(3, 2)) AS avg_rating,
  max(l.last_observed_at) AS last_observed_at
FROM product_latest l LEFT JOIN medians m ON m.category = l.category
GROUP BY l.category
"""

# Over the views product_latest and category_metrics and the stored tables.
PRICE_COMPARISON_SQL = f"""
WITH changes AS ({PRICE_CHANGES_SQL}),
two AS (
  SELECT product_key, max(price) FILTER (WHERE recency_rank = 1) AS latest_price,
         max(price) FILTER (WHERE recency_rank = 2) AS previous_price
  FROM changes WHERE recency_rank <= 2 GROUP BY product_key),
stats AS ({PRICE_STATISTICS_SQL})
SELECT l.product_key, l.source, l.product_name, l.brand, l.category, l.retailer, l.currency,
  t.latest_price, t.previous_price,
  CAST(CASE WHEN t.previous_price <> 0 THEN {_ROUND_RATIO.format(
    p='CAST((t.latest_price - t.previous_price) * 10000 AS BIGINT)',
    q='CAST(t.previous_price * 100 AS BIGINT)', unit='0.01')} END
    AS DECIMAL(18, 2)) AS price_change_pct,
  s.min_price, s.max_price, s.avg_price, s.observation_count,
  l.price_usd AS latest_price_usd, m.median_price_usd AS category_median_price_usd,
  CAST(CASE WHEN m.median_price_usd <> 0 THEN {_ROUND_RATIO.format(
    p='CAST(l.price_usd * 100 AS BIGINT)', q='CAST(m.median_price_usd * 100 AS BIGINT)',
    unit='0.001')} END AS DECIMAL(18, 3)) AS category_price_index,
  l.last_observed_at
FROM product_latest l
JOIN two t ON t.product_key = l.product_key
JOIN stats s ON s.product_key = l.product_key
LEFT JOIN category_metrics m ON m.category = l.category
"""
