"""Common table expressions (CTEs) shared by the DuckDB reference queries."""

CLEAN_CTE = """
clean AS (
  SELECT * FROM purchases
  WHERE customer_id IS NOT NULL AND txn_date IS NOT NULL AND quantity IS NOT NULL AND amount IS NOT NULL
)"""

# Requires a table or CTE named clean.
TRAINING_FROM_CLEAN_CTE = """
history AS (SELECT * FROM clean WHERE txn_date <= (SELECT max(txn_date) - 90 FROM clean)),
holdout AS (SELECT * FROM clean WHERE txn_date > (SELECT max(txn_date) - 90 FROM clean)),
training AS (
  SELECT rfm.*, coalesce(spend, 0)::DOUBLE AS holdout_spend, (spend IS NOT NULL)::INT AS holdout_active
  FROM (
    SELECT customer_id, (max(txn_date) - (SELECT max(txn_date) FROM history))::DOUBLE AS recency,
           count(*) AS frequency, sum(amount)::DOUBLE AS amount_sum,
           sum(amount)::DOUBLE / count(*) AS amount_mean
    FROM history GROUP BY customer_id
  ) rfm
  LEFT JOIN (SELECT customer_id, sum(amount) AS spend FROM holdout GROUP BY customer_id) USING (customer_id)
)"""

TRAINING_CTE = f"{CLEAN_CTE}, {TRAINING_FROM_CLEAN_CTE}"

# Requires a table or CTE named clean.
CURRENT_FEATURES_FROM_CLEAN_CTE = """
today AS (
  SELECT customer_id, min(txn_date) AS first_date, max(txn_date) AS last_date, sum(amount) AS amount,
         (max(txn_date) - (SELECT max(txn_date) FROM clean))::DOUBLE AS recency, count(*) AS frequency,
         sum(amount)::DOUBLE AS amount_sum, sum(amount)::DOUBLE / count(*) AS amount_mean
  FROM clean GROUP BY customer_id
)"""

CURRENT_FEATURES_CTE = f"{CLEAN_CTE}, {CURRENT_FEATURES_FROM_CLEAN_CTE}"

# Requires a table or CTE named clean.
MONTHS_CTE = """
months AS (
  SELECT unnest(generate_series(
    date_trunc('month', min(txn_date)), date_trunc('month', max(txn_date)), INTERVAL 1 MONTH
  ))::DATE AS month_start
  FROM clean
)"""

SUBMITTED_REQUESTS_CTE = """
asked AS (
  SELECT DISTINCT *, coalesce(
    isfinite(recency) AND isfinite(frequency) AND isfinite(amount_sum) AND isfinite(amount_mean), false
  ) AS usable
  FROM form_requests WHERE n_clicks > 0
)"""


def scored(table: str, key: str) -> str:
    """Build CTEs that score ``table`` by traversing every saved tree. Requires ``WITH RECURSIVE``.

    Defines ``reached`` (one leaf per row and tree), ``predicted`` (one prediction per row and model)
    and ``scored`` (the input table with predictions from both current models).
    """
    return f"""
walk AS (
  SELECT {key}, recency, frequency, amount_sum, amount_mean, model_id, tree_no, node_no
  FROM {table} JOIN model_nodes ON node_no = 0
  UNION ALL
  SELECT {key}, recency, frequency, amount_sum, amount_mean, model_id, tree_no,
         if(CASE feature WHEN 'recency' THEN recency WHEN 'frequency' THEN frequency
                         WHEN 'amount_sum' THEN amount_sum ELSE amount_mean END < threshold, left_no, right_no)
  FROM walk JOIN model_nodes USING (model_id, tree_no, node_no) WHERE feature <> 'leaf'
),
reached AS (
  SELECT {key}, model_id, tree_no, leaf_value
  FROM walk JOIN model_nodes USING (model_id, tree_no, node_no) WHERE feature = 'leaf'
),
predicted AS (
  SELECT {key}, model_id, model_kind, base_margin + sum(leaf_value ORDER BY tree_no) AS margin,
         if(model_kind = 'spend', margin, 1 / (1 + exp(-margin))) AS prediction
  FROM reached JOIN saved_models USING (model_id) GROUP BY {key}, model_id, model_kind, base_margin
),
scored AS (
  SELECT * FROM {table} JOIN (
    SELECT {key}, max(prediction) FILTER (model_kind = 'spend') AS pred_spend,
           max(prediction) FILTER (model_kind = 'purchase') AS pred_prob
    FROM predicted WHERE model_id IN (SELECT max(model_id) FROM saved_models GROUP BY model_kind)
    GROUP BY {key}
  ) USING ({key})
)"""


RESPONSES_CTE = f"""{SUBMITTED_REQUESTS_CTE}, {scored("asked", "request_id")},
answers AS (
  SELECT request_id, session_id, sent_at, if(usable, 'ok', 'invalid') AS status,
         if(usable, pred_spend, NULL) AS pred_spend, if(usable, pred_prob, NULL) AS pred_prob
  FROM scored
)"""
