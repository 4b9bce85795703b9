"""DuckDB reference queries for the ledger jobs."""

from spendcast.plans.ingestion_sql import INGEST_PURCHASE_LOG
from spendcast.plans.inputs_sql import CLEAN_CTE, MONTHS_CTE, CURRENT_FEATURES_CTE

EXPLORE_PURCHASES = f"""
WITH {CURRENT_FEATURES_CTE}, {MONTHS_CTE}
SELECT (SELECT count(*) FROM clean) AS purchase_count, count(*) AS customer_count,
       min(first_date) AS earliest_first_purchase, max(first_date) AS latest_first_purchase,
       (SELECT count(*) FROM months) AS month_count,
       (SELECT count(*) FROM months ANTI JOIN clean ON date_trunc('month', txn_date) = month_start)
         AS empty_month_count,
       coalesce(sum(amount), 0)::DOUBLE AS total_amount
FROM today
"""

EXPLORE_PURCHASE_LOG = f"""
WITH clean AS ({INGEST_PURCHASE_LOG}), {MONTHS_CTE},
firsts AS (SELECT * FROM clean QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY txn_date, seq) = 1),
chosen AS (SELECT customer_id FROM clean GROUP BY customer_id ORDER BY min(seq) LIMIT 10)
SELECT 'first_purchase' AS section, customer_id, txn_date AS report_date, quantity, amount::DECIMAL(38,2) AS amount
FROM firsts
UNION ALL SELECT 'acquisition_start', NULL, min(txn_date), NULL, NULL FROM firsts HAVING count(*) > 0
UNION ALL SELECT 'acquisition_end', NULL, max(txn_date), NULL, NULL FROM firsts HAVING count(*) > 0
UNION ALL SELECT 'month', NULL, month_start, NULL, coalesce(sum(amount), 0)
FROM months LEFT JOIN clean ON date_trunc('month', txn_date) = month_start GROUP BY month_start
UNION ALL SELECT 'daily', customer_id, txn_date, sum(quantity)::BIGINT, sum(amount)
FROM clean SEMI JOIN chosen USING (customer_id) GROUP BY customer_id, txn_date
"""

FIRST_PURCHASES = f"""
WITH {CLEAN_CTE}
SELECT customer_id, seq, txn_date, quantity, amount FROM clean
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY txn_date, seq) = 1
"""

ACQUISITION_RANGE = f"""
WITH {CURRENT_FEATURES_CTE}
SELECT count(*) AS customer_count, min(first_date) AS earliest_first_purchase,
       max(first_date) AS latest_first_purchase
FROM today
"""

DISTINCT_CUSTOMERS = f"""
WITH {CLEAN_CTE}
SELECT customer_id, min(seq) AS first_seq, row_number() OVER (ORDER BY min(seq)) AS position
FROM clean GROUP BY customer_id
"""

ORDERED_PURCHASES = f"""
WITH {CLEAN_CTE}
SELECT seq, row_number() OVER (ORDER BY customer_id, txn_date, seq) AS position,
       customer_id, txn_date, quantity, amount
FROM clean
"""

FIRST_CUSTOMERS_DAILY = f"""
WITH {CLEAN_CTE}
SELECT customer_id, txn_date, position::INT AS position,
       sum(quantity)::BIGINT AS quantity, sum(amount)::DOUBLE AS amount
FROM clean JOIN ({DISTINCT_CUSTOMERS}) USING (customer_id) WHERE position <= 10 GROUP BY ALL
"""

CUSTOMER_SUBSET = f"""
WITH {CLEAN_CTE}
SELECT seq, customer_id, txn_date, quantity, amount
FROM clean WHERE customer_id IN (SELECT customer_id FROM watchlist)
"""

WATCHLIST_DAILY_TOTALS = f"""
WITH {CLEAN_CTE}
SELECT customer_id, txn_date, count(*) AS purchase_count,
       sum(quantity)::BIGINT AS quantity, sum(amount)::DOUBLE AS amount
FROM clean WHERE customer_id IN (SELECT customer_id FROM watchlist) GROUP BY ALL
"""

MONTHLY_REVENUE = f"""
WITH {CLEAN_CTE}, {MONTHS_CTE}
SELECT month_start, coalesce(sum(amount), 0)::DOUBLE AS revenue
FROM months LEFT JOIN clean ON date_trunc('month', txn_date) = month_start GROUP BY month_start
"""

MONTHLY_REVENUE_RESTATEMENT = f"""
WITH {CLEAN_CTE},
added AS (
  SELECT date_trunc('month', txn_date)::DATE AS month_start, date_trunc('month', loaded_at)::DATE AS load_month,
         count(*) AS added_count, sum(amount) AS amount
  FROM clean GROUP BY ALL
)
SELECT month_start, load_month, added_count, amount::DOUBLE AS added_revenue,
       sum(amount) OVER (PARTITION BY month_start ORDER BY load_month)::DOUBLE AS revenue_to_date
FROM added
"""

REVENUE_CONCENTRATION = f"""
WITH {CURRENT_FEATURES_CTE},
ranked AS (
  SELECT amount, row_number() OVER best_first AS customer_count, sum(amount) OVER best_first AS earned
  FROM today WINDOW best_first AS (ORDER BY amount DESC, customer_id)
),
marks AS (SELECT unnest(range(1, 101))::INT AS top_pct, count(*) AS n, sum(amount) AS everything FROM today)
SELECT top_pct, customer_count, earned::DOUBLE AS revenue, amount::DOUBLE AS min_customer_total,
       earned::DOUBLE / nullif(everything, 0)::DOUBLE AS revenue_share
FROM marks JOIN ranked ON customer_count = (n * top_pct + 99) // 100
"""
