"""DuckDB reference queries for the feature jobs."""

from spendcast.plans.ingestion_sql import MAP_PURCHASE_SOURCES
from spendcast.plans.inputs_sql import (
    CLEAN_CTE,
    CURRENT_FEATURES_CTE,
    TRAINING_CTE,
    TRAINING_FROM_CLEAN_CTE,
)

HISTORY_HOLDOUT_SPLIT = f"""
WITH {CLEAN_CTE}
SELECT seq, if(txn_date <= cutoff_date, 'history', 'holdout') AS side, cutoff_date,
       customer_id, txn_date, quantity, amount
FROM (SELECT *, max(txn_date) OVER () - 90 AS cutoff_date FROM clean)
"""

HOLDOUT_TARGETS = f"""
WITH {TRAINING_CTE}
SELECT customer_id, sum(amount)::DOUBLE AS holdout_spend, max(txn_date) AS last_date, 1 AS holdout_active,
       customer_id IN (SELECT customer_id FROM history) AS has_history
FROM holdout GROUP BY customer_id
"""

TRAINING_TABLE = f"WITH {TRAINING_CTE} SELECT * FROM training"

ORDERS_TRAINING_TABLE = f"""
WITH clean AS (SELECT * FROM ({MAP_PURCHASE_SOURCES}) WHERE source = 'orders'), {TRAINING_FROM_CLEAN_CTE}
SELECT * FROM training
"""

ROLLING_TRAINING_TABLES = f"""
WITH {CLEAN_CTE},
cutoffs AS (
  SELECT max(txn_date) - unnest(generate_series(90, max(txn_date) - min(txn_date), 90))::INT AS cutoff_date
  FROM clean
),
seen AS (
  SELECT cutoff_date, customer_id, max(txn_date) AS last_date, count(*) AS frequency, sum(amount) AS amount
  FROM cutoffs JOIN clean ON txn_date <= cutoff_date GROUP BY ALL
),
later AS (
  SELECT cutoff_date, customer_id, sum(amount) AS spend
  FROM cutoffs JOIN clean ON txn_date BETWEEN cutoff_date + 1 AND cutoff_date + 90 GROUP BY ALL
)
SELECT cutoff_date, customer_id, (last_date - max(last_date) OVER (PARTITION BY cutoff_date))::DOUBLE AS recency,
       frequency, amount::DOUBLE AS amount_sum, amount::DOUBLE / frequency AS amount_mean,
       coalesce(spend, 0)::DOUBLE AS holdout_spend, (spend IS NOT NULL)::INT AS holdout_active
FROM seen LEFT JOIN later USING (cutoff_date, customer_id)
"""

HORIZON_COMPARISON = f"""
WITH {CURRENT_FEATURES_CTE},
horizons AS (
  SELECT horizon_days, (SELECT max(txn_date) FROM clean) - horizon_days AS cutoff_date
  FROM (VALUES (30), (60), (90), (180), (365)) lengths(horizon_days)
)
SELECT horizon_days, cutoff_date,
       (SELECT count(*) FROM today WHERE first_date <= cutoff_date) AS training_customers,
       (SELECT count(*) FROM today WHERE first_date <= cutoff_date AND last_date > cutoff_date)
         AS active_customers,
       (SELECT count(*) FROM today WHERE first_date > cutoff_date) AS lost_customers,
       (SELECT coalesce(sum(clean.amount), 0)::DOUBLE FROM clean JOIN today USING (customer_id)
        WHERE first_date <= cutoff_date AND txn_date > cutoff_date) AS holdout_spend
FROM horizons
"""

ASSIGN_FOLDS = f"""
WITH {TRAINING_CTE}
SELECT customer_id, (ntile(5) OVER (ORDER BY customer_id) - 1)::INT AS fold FROM training
"""

# Assign folds round-robin, one class at a time, then sort the fold numbers within each class.
ASSIGN_STRATIFIED_FOLDS = f"""
WITH {TRAINING_CTE},
placed AS (
  SELECT customer_id, holdout_active, row_number() OVER class AS place, first(customer_id) OVER class AS lowest
  FROM training WINDOW class AS (PARTITION BY holdout_active ORDER BY customer_id)
),
dealt AS (SELECT holdout_active, (row_number() OVER (ORDER BY lowest, place) - 1) % 5 AS fold FROM placed),
sorted AS (SELECT *, row_number() OVER (PARTITION BY holdout_active ORDER BY fold) AS place FROM dealt)
SELECT customer_id, holdout_active, fold::INT AS fold FROM placed JOIN sorted USING (holdout_active, place)
"""

INCREMENTAL_FEATURE_REFRESH = f"""
WITH {CURRENT_FEATURES_CTE} SELECT customer_id, last_date, recency, frequency, amount_sum, amount_mean FROM today
"""

LATE_ROW_FEATURE_IMPACT = f"""
WITH {TRAINING_CTE},
marked AS (SELECT *, loaded_at::DATE <= (SELECT max(txn_date) - 90 FROM clean) AS known FROM history)
SELECT customer_id, count(*) AS frequency, sum(amount)::DOUBLE AS amount_sum, max(txn_date) AS last_date,
       count(*) FILTER (known) AS known_frequency,
       coalesce(sum(amount) FILTER (known), 0)::DOUBLE AS known_amount_sum,
       max(txn_date) FILTER (known) AS known_last_date
FROM marked GROUP BY customer_id HAVING NOT bool_and(known)
"""

FEATURE_DRIFT = f"""
WITH {TRAINING_CTE},
customers AS (
  SELECT is_training, max(txn_date) - max(max(txn_date)) OVER (PARTITION BY is_training) AS recency,
         count(*) AS frequency, (sum(amount) * 100)::BIGINT AS amount_sum,
         floor((sum(amount) * 100)::BIGINT / count(*))::BIGINT AS amount_mean
  FROM (SELECT *, true AS is_training FROM history UNION ALL SELECT *, false FROM clean)
  GROUP BY is_training, customer_id
),
curves AS (
  SELECT feature, sum(is_training::INT) OVER up_to AS earlier, sum(1 - is_training::INT) OVER up_to AS later
  FROM (UNPIVOT customers ON recency, frequency, amount_sum, amount_mean INTO NAME feature VALUE value)
  WINDOW up_to AS (PARTITION BY feature ORDER BY value)
),
sizes AS (
  SELECT feature, max(earlier)::BIGINT AS training_count, max(later)::BIGINT AS current_count
  FROM curves GROUP BY feature
)
SELECT feature, training_count, current_count,
       max(abs(earlier / training_count - later / current_count)) AS ks_distance
FROM curves JOIN sizes USING (feature) WHERE training_count > 0 GROUP BY ALL
"""
