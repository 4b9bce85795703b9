"""DuckDB reference queries for the model evaluation and explainability jobs."""

from spendcast.plans.inputs_sql import TRAINING_CTE, scored

SAVED_MODEL_IMPORTANCE = """
SELECT model_id, feature, model_kind, count(*) AS split_count, avg(nodes.gain) AS gain,
       row_number() OVER (PARTITION BY model_id ORDER BY avg(nodes.gain), feature)::INT AS position
FROM model_nodes nodes JOIN saved_models USING (model_id)
WHERE feature <> 'leaf' GROUP BY model_id, feature, model_kind
"""

# ROC AUC is computed from the ranks of active customers (Mann-Whitney U statistic).
COMPARE_SAVED_MODELS = f"""
WITH RECURSIVE {TRAINING_CTE}, {scored("training", "customer_id")},
ranked AS (
  SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank
  FROM predicted JOIN training USING (customer_id) WINDOW rising AS (PARTITION BY model_id ORDER BY prediction)
),
graded AS (
  SELECT model_id, model_kind, if(
    model_kind = 'spend',
    -avg(abs(prediction - holdout_spend)),
    (avg(mid_rank) FILTER (holdout_active = 1) - (sum(holdout_active) + 1) / 2)
      / nullif(sum(1 - holdout_active), 0)
  ) AS score
  FROM ranked GROUP BY model_id, model_kind
)
SELECT *, score IS NOT NULL
          AND row_number() OVER (PARTITION BY model_kind ORDER BY score DESC, model_id) = 1 AS is_best
FROM graded
"""

BOOSTING_ROUND_METRICS = f"""
WITH RECURSIVE {TRAINING_CTE}, {scored("training", "customer_id")},
staged AS (
  SELECT *, base_margin + sum(leaf_value) OVER (PARTITION BY model_id, customer_id ORDER BY tree_no) AS margin
  FROM reached JOIN saved_models USING (model_id)
)
SELECT model_id, tree_no + 1 AS tree_count, avg(CASE
  WHEN model_kind = 'spend' THEN abs(margin - holdout_spend)
  WHEN holdout_active = 1 THEN ln(1 + exp(-margin))
  ELSE ln(1 + exp(margin)) END) AS loss
FROM staged JOIN training USING (customer_id) GROUP BY ALL
"""
