"""DuckDB reference queries for the monitoring jobs."""

from spendcast.plans.inputs_sql import CLEAN_CTE

_SCORES_CTE = """
scores AS (
  SELECT DISTINCT cutoff_date, customer_id, pred_spend, pred_prob FROM past_scores
  WHERE isfinite(pred_spend) AND isfinite(pred_prob)
),
runs AS (SELECT DISTINCT cutoff_date FROM scores)"""

_OUTCOMES_CTE = f"""{CLEAN_CTE}, {_SCORES_CTE},
outcomes AS (
  SELECT scores.*, coalesce(sum(amount), 0) AS spend, count(seq) > 0 AS active
  FROM scores LEFT JOIN clean
    ON clean.customer_id = scores.customer_id AND txn_date BETWEEN cutoff_date + 1 AND cutoff_date + 90
  GROUP BY ALL
)"""

_RECENT_BUYERS_CTE = f"""{_OUTCOMES_CTE},
recencies AS (
  SELECT cutoff_date, customer_id,
         (max(txn_date) - max(max(txn_date)) OVER (PARTITION BY cutoff_date))::DOUBLE AS recency
  FROM runs JOIN clean ON txn_date <= cutoff_date GROUP BY cutoff_date, customer_id
),
recent AS (SELECT * FROM outcomes JOIN recencies USING (cutoff_date, customer_id) WHERE recency > -90)"""

_SPEND_RANK_WINDOW = "(PARTITION BY cutoff_date ORDER BY pred_spend DESC, customer_id)"

TOP_PREDICTED_SPEND = f"""
WITH {_OUTCOMES_CTE}
SELECT cutoff_date, customer_id, row_number() OVER {_SPEND_RANK_WINDOW}::INT AS position, pred_spend, pred_prob,
       spend::DOUBLE AS actual_spend
FROM outcomes QUALIFY position <= 100
"""

AT_RISK_CUSTOMERS = f"""
WITH {_RECENT_BUYERS_CTE}
SELECT cutoff_date, customer_id,
       row_number() OVER (PARTITION BY cutoff_date ORDER BY pred_prob DESC, customer_id) AS position,
       recency, pred_prob
FROM recent WHERE pred_prob < 0.2
"""

MISSED_OPPORTUNITIES = f"""
WITH {_OUTCOMES_CTE}
SELECT cutoff_date, customer_id, row_number() OVER {_SPEND_RANK_WINDOW} AS position, pred_spend,
       active::INT AS was_active
FROM outcomes WHERE spend = 0
"""

SPEND_MAE = f"""
WITH {_OUTCOMES_CTE}
SELECT cutoff_date, count(*) AS customer_count, -avg(abs(pred_spend - spend)) AS neg_mae,
       avg(pred_spend) AS mean_predicted, avg(spend) AS mean_actual
FROM outcomes GROUP BY cutoff_date
"""

# Compute ROC AUC from the active customers' ranks (Mann-Whitney U statistic).
PURCHASE_AUC = f"""
WITH {_OUTCOMES_CTE},
ranked AS (
  SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank
  FROM outcomes WINDOW rising AS (PARTITION BY cutoff_date ORDER BY pred_prob)
)
SELECT cutoff_date, count(*) FILTER (active) AS active_count, count(*) FILTER (NOT active) AS inactive_count,
       (avg(mid_rank) FILTER (active) - (active_count + 1) / 2) / nullif(inactive_count, 0) AS auc
FROM ranked GROUP BY cutoff_date
"""

PROBABILITY_CALIBRATION = f"""
WITH {_OUTCOMES_CTE}
SELECT cutoff_date, least(greatest(floor(pred_prob * 10), 0), 9)::INT AS band, count(*) AS customer_count,
       avg(pred_prob) AS mean_prob, avg(active::INT) AS active_share
FROM outcomes GROUP BY ALL
"""

SPEND_GAINS_BY_DECILE = f"""
WITH {_OUTCOMES_CTE},
placed AS (
  SELECT *, 1 + 10 * (row_number() OVER {_SPEND_RANK_WINDOW} - 1) // count(*) OVER (PARTITION BY cutoff_date) AS tenth
  FROM outcomes
)
SELECT cutoff_date, tenth::INT AS decile, count(*) AS customer_count, sum(pred_spend) AS predicted_spend,
       sum(spend)::DOUBLE AS actual_spend,
       sum(sum(spend)) OVER (PARTITION BY cutoff_date ORDER BY tenth)::DOUBLE
         / nullif(sum(sum(spend)) OVER (PARTITION BY cutoff_date), 0)::DOUBLE AS cumulative_share
FROM placed GROUP BY cutoff_date, tenth
"""

AT_RISK_THRESHOLD_SWEEP = f"""
WITH {_RECENT_BUYERS_CTE},
tried AS (SELECT *, unnest(range(5, 100, 5))::INT AS threshold_pct FROM recent)
SELECT cutoff_date, threshold_pct, count(*) FILTER (pred_prob < threshold_pct / 100) AS listed_count,
       count(*) FILTER (pred_prob < threshold_pct / 100 AND NOT active) AS lapsed_count,
       lapsed_count / nullif(listed_count, 0) AS hit_rate,
       lapsed_count / nullif(count(*) FILTER (NOT active), 0) AS recall
FROM tried GROUP BY cutoff_date, threshold_pct
"""

RISK_MIGRATION = f"""
WITH {_SCORES_CTE},
pairs AS (
  SELECT cutoff_date AS from_cutoff, lead(cutoff_date) OVER (ORDER BY cutoff_date) AS to_cutoff
  FROM runs QUALIFY to_cutoff IS NOT NULL
),
states AS (SELECT cutoff_date, customer_id, if(pred_prob < 0.2, 'unlikely', 'likely') AS state FROM scores),
earlier AS (SELECT * FROM pairs JOIN states ON cutoff_date = from_cutoff),
later AS (SELECT * FROM pairs JOIN states ON cutoff_date = to_cutoff)
SELECT from_cutoff, coalesce(earlier.state, 'unscored') AS from_state,
       coalesce(later.state, 'unscored') AS to_state, to_cutoff, count(*) AS customer_count
FROM earlier FULL JOIN later USING (from_cutoff, to_cutoff, customer_id) GROUP BY ALL
"""

LATEST_SCORES_UPSERT = f"""
WITH {_SCORES_CTE}
SELECT customer_id, cutoff_date, pred_spend, pred_prob FROM scores
QUALIFY cutoff_date = max(cutoff_date) OVER (PARTITION BY customer_id)
"""
