"""DuckDB reference queries for each streaming job's expected output after processing a full table."""

from spendcast.plans.ingestion_sql import INGEST_PURCHASE_LOG
from spendcast.plans.inputs_sql import (
    RESPONSES_CTE,
    SUBMITTED_REQUESTS_CTE,
    CLEAN_CTE,
    CURRENT_FEATURES_CTE,
    scored,
)
from spendcast.plans.ledger_sql import FIRST_PURCHASES

STREAM_INGEST_LOG = INGEST_PURCHASE_LOG

STREAM_MONTHLY_REVENUE = f"""
WITH {CLEAN_CTE}
SELECT date_trunc('month', txn_date)::DATE AS month_start, count(*) AS purchase_count,
       sum(amount)::DOUBLE AS revenue
FROM clean GROUP BY ALL
"""

STREAM_NEW_CUSTOMERS = f"""
SELECT txn_date AS first_date, count(*) AS new_customers, sum(amount)::DOUBLE AS first_amount
FROM ({FIRST_PURCHASES}) GROUP BY txn_date
"""

STREAM_AT_RISK_CUSTOMERS = f"""
WITH RECURSIVE {CURRENT_FEATURES_CTE}, {scored("today", "customer_id")}
SELECT customer_id, recency, frequency, amount_sum, amount_mean, pred_prob
FROM scored WHERE recency > -90 AND pred_prob < 0.2
"""

STREAM_ACTIVITY_SPELLS = f"""
WITH {CLEAN_CTE},
gaps AS (SELECT *, txn_date - lag(txn_date) OVER (PARTITION BY customer_id ORDER BY txn_date) AS gap FROM clean),
numbered AS (
  SELECT *, count(*) FILTER (gap > 90) OVER (PARTITION BY customer_id ORDER BY txn_date) AS spell FROM gaps
)
SELECT customer_id, min(txn_date) AS first_date, max(txn_date) AS last_date, count(*) AS purchase_count,
       sum(amount)::DOUBLE AS amount, (SELECT max(txn_date) FROM clean) - max(txn_date) > 90 AS lapsed
FROM numbered GROUP BY customer_id, spell
"""

STREAM_SCORE_REQUESTS = f"WITH RECURSIVE {RESPONSES_CTE} SELECT request_id, status, pred_spend, pred_prob FROM answers"

STREAM_SESSION_ANSWERS = f"""
WITH RECURSIVE {RESPONSES_CTE}
SELECT session_id, count(*) OVER (PARTITION BY session_id) AS request_count, request_id, status,
       pred_spend, pred_prob
FROM answers WHERE session_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY sent_at DESC, request_id DESC) = 1
"""

STREAM_REQUEST_HEALTH = f"""
WITH {SUBMITTED_REQUESTS_CTE}
SELECT sent_at::DATE AS sent_date, hour(sent_at)::INT AS sent_hour, count(*) AS request_count,
       count(*) FILTER (NOT usable) AS invalid_count,
       count(*) FILTER (usable AND recency > 0) AS positive_recency_count
FROM asked GROUP BY ALL
"""
