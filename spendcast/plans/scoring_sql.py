"""DuckDB reference queries for the scoring jobs."""

from spendcast.plans.inputs_sql import (
    RESPONSES_CTE,
    SUBMITTED_REQUESTS_CTE,
    CURRENT_FEATURES_CTE,
    CURRENT_FEATURES_FROM_CLEAN_CTE,
    TRAINING_CTE,
    scored,
)

SCORE_CUSTOMERS = f"""WITH RECURSIVE {TRAINING_CTE}, {scored("training", "customer_id")} SELECT * FROM scored"""

CUSTOMER_SEGMENT_LISTS = f"""
WITH RECURSIVE {TRAINING_CTE}, {scored("training", "customer_id")},
members AS (
  SELECT 'top_spend' AS segment, pred_spend AS score, * FROM scored
  UNION ALL SELECT 'at_risk', pred_prob, * FROM scored WHERE recency > -90 AND pred_prob < 0.2
  UNION ALL SELECT 'missed_opportunity', pred_spend, * FROM scored WHERE holdout_spend = 0
)
SELECT segment, customer_id,
       row_number() OVER (PARTITION BY segment ORDER BY score DESC, customer_id) AS position,
       pred_spend, pred_prob
FROM members
"""

FORWARD_SCORES = f"""
WITH RECURSIVE {CURRENT_FEATURES_CTE}, {scored("today", "customer_id")}
SELECT customer_id, max(last_date) OVER () AS as_of_date, recency, frequency, amount_sum, amount_mean,
       pred_spend, pred_prob
FROM scored
"""

FORECAST_SPEND_RANGES = f"""
WITH RECURSIVE {TRAINING_CTE}, {CURRENT_FEATURES_FROM_CLEAN_CTE},
stages AS (SELECT true AS is_known, * FROM training UNION ALL BY NAME SELECT false AS is_known, * FROM today),
{scored("stages", "is_known, customer_id")},
in_order AS (SELECT list(pred_spend ORDER BY pred_spend) AS known FROM scored WHERE is_known HAVING count(*) > 0),
edges AS (SELECT [known[(len(known) * j + 9) // 10] FOR j IN range(1, 10)] AS edges FROM in_order),
banded AS (SELECT *, len([edge FOR edge IN edges IF edge < pred_spend])::INT AS band FROM scored, edges),
margins AS (
  SELECT band, count(*) AS m, (count(*) + 1) // 20 AS k, list_sort(list(holdout_spend - pred_spend)) AS errors
  FROM banded WHERE is_known GROUP BY band
)
SELECT customer_id, pred_spend, band, coalesce(m, 0) AS band_rows,
       pred_spend + errors[k] AS low_spend, pred_spend + errors[m + 1 - k] AS high_spend
FROM banded LEFT JOIN margins USING (band) WHERE NOT is_known
"""

COHORT_VALUE_FORECAST = f"""
WITH RECURSIVE {CURRENT_FEATURES_CTE}, {scored("today", "customer_id")}
SELECT date_trunc('month', first_date)::DATE AS cohort_month, count(*) AS customer_count,
       sum(amount)::DOUBLE AS spend_to_date, sum(pred_prob) AS expected_buyers,
       sum(pred_spend) AS predicted_spend
FROM scored GROUP BY ALL
"""

SCORE_REQUESTS = f"""
WITH RECURSIVE {RESPONSES_CTE}
SELECT request_id, status, pred_spend, pred_prob,
       format('${{:,.2f}}', pred_spend) AS spend_text, format('{{:.2f}}%', pred_prob * 100) AS prob_text
FROM answers
"""

REQUEST_RANGE_AUDIT = f"""
WITH {TRAINING_CTE}, {SUBMITTED_REQUESTS_CTE},
ranges AS (
  SELECT feature, min(value) AS train_min, max(value) AS train_max
  FROM training UNPIVOT (value FOR feature IN (recency, frequency, amount_sum, amount_mean)) GROUP BY feature
),
typed AS (
  SELECT feature, if(isfinite(value), value, NULL) AS number
  FROM asked UNPIVOT INCLUDE NULLS (value FOR feature IN (recency, frequency, amount_sum, amount_mean))
)
SELECT feature, train_min, train_max, count(typed.feature) - count(number) AS unusable_count,
       count(*) FILTER (number < train_min) AS below_count, count(*) FILTER (number > train_max) AS above_count,
       count(*) FILTER (number BETWEEN train_min AND train_max) AS within_count
FROM ranges LEFT JOIN typed USING (feature) GROUP BY ALL
"""
