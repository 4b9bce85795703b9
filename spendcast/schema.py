"""Column names, table schemas and business constants shared by all jobs."""

# Length of the forecast horizon, and of the holdout period used for training labels.
HORIZON_DAYS = 90

# A customer is at risk if their last purchase was fewer than RECENT_DAYS days ago and their
# repeat-purchase probability is below AT_RISK_THRESHOLD.
RECENT_DAYS = 90
AT_RISK_THRESHOLD = 0.20

PURCHASE_FIELDS = ("customer_id", "txn_date", "quantity", "amount")
FEATURES = ("recency", "frequency", "amount_sum", "amount_mean")
LABELS = ("holdout_spend", "holdout_active")
PREDICTIONS = ("pred_spend", "pred_prob")

MONEY_TYPE = "decimal(18,2)"
MONEY_TOTAL_TYPE = "decimal(28,2)"

TABLE_SCHEMAS = {
    "purchases": (
        f"seq bigint, customer_id bigint, txn_date date, quantity bigint, amount {MONEY_TYPE}, "
        "loaded_at timestamp_ntz"
    ),
    "purchase_log": "line_no bigint, raw_line string",
    "form_requests": (
        "request_id bigint, session_id bigint, sent_at timestamp_ntz, n_clicks int, "
        "recency double, frequency double, amount_sum double, amount_mean double"
    ),
    "past_scores": (
        "customer_id bigint, cutoff_date date, pred_spend double, pred_prob double, saved_at timestamp_ntz"
    ),
    "watchlist": "customer_id bigint, added_on date",
    "saved_models": (
        "model_id bigint, model_kind string, base_margin double, learning_rate double, saved_on date"
    ),
    "model_nodes": (
        "node_id bigint, model_id bigint, tree_no int, node_no int, feature string, threshold double, "
        "left_no int, right_no int, leaf_value double, gain double, cover bigint"
    ),
    "model_settings": "name string, json_value string",
    # These outputs are partitioned by their last column, so an empty table has no data files.
    "parsed_log": (
        f"line_no bigint, customer_id bigint, txn_date date, quantity bigint, amount {MONEY_TYPE}, "
        "raw_line string, verdict string"
    ),
    "feature_importance": (
        "model_id bigint, feature string, split_count bigint, gain double, position int, model_kind string"
    ),
}
