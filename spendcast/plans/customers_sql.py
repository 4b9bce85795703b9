"""DuckDB reference queries for the customer analytics jobs."""

from spendcast.plans.inputs_sql import (
    CLEAN_CTE,
    MONTHS_CTE,
    CURRENT_FEATURES_CTE,
    TRAINING_CTE,
)

_BUYER_MONTHS_CTE = """
buyer_months AS (
  SELECT customer_id, date_trunc('month', first_date)::DATE AS cohort_month,
         date_trunc('month', txn_date)::DATE AS month_start, sum(clean.amount) AS amount
  FROM clean JOIN today USING (customer_id) GROUP BY ALL
)"""

COHORT_RETENTION = f"""
WITH {CURRENT_FEATURES_CTE}, {MONTHS_CTE}, {_BUYER_MONTHS_CTE},
cohorts AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM buyer_months GROUP BY ALL),
cells AS (
  SELECT cohort_month, date_diff('month', cohort_month, month_start)::INT AS month_offset, cohort_size,
         count(customer_id) AS active_customers, coalesce(sum(amount), 0) AS amount
  FROM cohorts JOIN months ON month_start >= cohort_month
  LEFT JOIN buyer_months USING (cohort_month, month_start) GROUP BY ALL
)
SELECT * EXCLUDE (amount), amount::DOUBLE AS revenue,
       sum(amount) OVER (PARTITION BY cohort_month ORDER BY month_offset)::DOUBLE / cohort_size
         AS value_per_customer
FROM cells
"""

MONTHLY_CUSTOMER_FLOWS = f"""
WITH {CURRENT_FEATURES_CTE}, {MONTHS_CTE}, {_BUYER_MONTHS_CTE},
carried AS (
  SELECT customer_id, (month_start + INTERVAL 1 MONTH)::DATE AS month_start, true AS bought_before
  FROM buyer_months
),
flows AS (
  SELECT month_start, amount, CASE
    WHEN amount IS NULL THEN 'paused' WHEN month_start = cohort_month THEN 'new'
    WHEN bought_before THEN 'continuing' ELSE 'returning' END AS flow
  FROM buyer_months FULL JOIN carried USING (customer_id, month_start)
)
SELECT month_start,
       count(*) FILTER (flow = 'new') AS new_customers,
       count(*) FILTER (flow = 'continuing') AS continuing_customers,
       count(*) FILTER (flow = 'returning') AS returning_customers,
       count(*) FILTER (flow = 'paused') AS paused_customers,
       coalesce(sum(amount) FILTER (flow = 'new'), 0)::DOUBLE AS new_revenue,
       coalesce(sum(amount) FILTER (flow = 'continuing'), 0)::DOUBLE AS continuing_revenue,
       coalesce(sum(amount) FILTER (flow = 'returning'), 0)::DOUBLE AS returning_revenue
FROM months LEFT JOIN flows USING (month_start) GROUP BY month_start
"""

RFM_QUINTILES = f"""
WITH {CURRENT_FEATURES_CTE}
SELECT customer_id,
       (1 + 5 * (rank() OVER (ORDER BY last_date) - 1) // count(*) OVER ())::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY amount) - 1) // count(*) OVER ())::INT AS monetary_score
FROM today
"""

RECENCY_FREQUENCY_GRID = f"""
WITH {TRAINING_CTE}
SELECT (floor(-recency / 30) * 30)::INT AS idle_days_from,
       pow(2, floor(log2(frequency)))::BIGINT AS frequency_from, count(*) AS customer_count,
       avg(holdout_active) AS active_share, avg(holdout_spend) AS mean_holdout_spend
FROM training GROUP BY ALL
"""

PURCHASE_GAPS = f"""
WITH {CLEAN_CTE},
gaps AS (
  SELECT *, txn_date - lag(txn_date) OVER (PARTITION BY customer_id ORDER BY txn_date) AS gap
  FROM (SELECT DISTINCT customer_id, txn_date FROM clean)
)
SELECT customer_id, count(*) AS gap_count, arg_min(gap, txn_date)::INT AS first_gap, avg(gap) AS mean_gap,
       median(gap) AS median_gap, max(gap)::INT AS max_gap,
       ((SELECT max(txn_date) FROM clean) - max(txn_date))::INT AS idle_days
FROM gaps WHERE gap IS NOT NULL GROUP BY customer_id
"""

APPROX_HEAVY_CUSTOMERS = f"""
WITH {CLEAN_CTE}
SELECT customer_id, count(*) AS estimated_rows, sum(count(*)) OVER ()::BIGINT AS total_rows
FROM clean GROUP BY customer_id QUALIFY estimated_rows >= total_rows * 0.002::DOUBLE
"""

# Exact baseline for approx_active_customers.
EXACT_ACTIVE_CUSTOMERS = f"""
WITH {CLEAN_CTE},
days AS (
  SELECT unnest(generate_series(min(txn_date), max(txn_date), INTERVAL 1 DAY))::DATE AS as_of_date FROM clean
)
SELECT as_of_date, count(seq) AS purchase_count, count(DISTINCT customer_id) AS active_customers
FROM days LEFT JOIN clean ON txn_date BETWEEN as_of_date - 89 AND as_of_date GROUP BY as_of_date
"""
