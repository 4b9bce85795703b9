"""DuckDB reference queries for the ingestion jobs."""

from spendcast.plans.inputs_sql import CLEAN_CTE

_VERDICTS_CTE = r"""
split AS (SELECT line_no, regexp_extract_all(raw_line, '[^ \t\r]+') AS fields FROM purchase_log),
present AS (
  SELECT line_no, len(fields) AS field_count,
         [if(field IN ('NA', 'N/A', 'NaN', 'nan', 'NULL', 'null'), NULL, field) FOR field IN fields] AS f
  FROM split
),
verdicts AS (
  SELECT line_no, f, CASE
    WHEN field_count = 0 THEN 'blank'
    WHEN field_count > 4 THEN 'extra_fields'
    WHEN f[2] IS NOT NULL AND NOT (
      f[2] SIMILAR TO '[0-9]{8}' AND f[2] >= '0001' AND try_strptime(f[2], '%Y%m%d') IS NOT NULL
    ) THEN 'bad_date'
    WHEN f[1] NOT SIMILAR TO '[0-9]{1,18}' OR f[3] NOT SIMILAR TO '-?[0-9]{1,18}'
      OR f[4] NOT SIMILAR TO '-?[0-9]{1,16}(\.[0-9]{1,2})?' THEN 'bad_number'
    WHEN list_count(f) < 4 THEN 'incomplete'
    ELSE 'ok' END AS verdict
  FROM present
)"""

INGEST_PURCHASE_LOG = f"""
WITH {_VERDICTS_CTE}
SELECT line_no AS seq, f[1]::BIGINT AS customer_id, strptime(f[2], '%Y%m%d')::DATE AS txn_date,
       f[3]::BIGINT AS quantity, f[4]::DECIMAL(18,2) AS amount
FROM verdicts WHERE verdict = 'ok'
"""

VALIDATE_PURCHASE_LOG = f"""
WITH {_VERDICTS_CTE}
SELECT verdict, count(*) AS line_count, min(line_no) AS first_line_no, max(line_no) AS last_line_no
FROM verdicts GROUP BY verdict
"""

PROFILE_COLUMNS = f"""
WITH {CLEAN_CTE},
counts AS (
  SELECT 'raw' AS stage, count(*) AS row_count,
         [count(customer_id), count(txn_date), count(quantity), count(amount)] AS filled FROM purchases
  UNION ALL
  SELECT 'clean', count(*), [count(customer_id), count(txn_date), count(quantity), count(amount)] FROM clean
)
SELECT stage, unnest(['customer_id', 'txn_date', 'quantity', 'amount']) AS column_name,
       unnest(['bigint', 'date', 'bigint', 'decimal(18,2)']) AS data_type,
       row_count, unnest(filled) AS non_null_count
FROM counts
"""

MAP_PURCHASE_SOURCES = """
SELECT * FROM (
  SELECT 'orders' AS source, o_orderkey AS seq, o_custkey AS customer_id, o_orderdate::DATE AS txn_date,
         1::BIGINT AS quantity, try_cast(o_totalprice::VARCHAR AS DECIMAL(18,2)) AS amount
  FROM orders
  UNION ALL
  SELECT 'events', event_id, user_id, ts::DATE, 1, try_cast(value::VARCHAR AS DECIMAL(18,2))
  FROM events WHERE event_type = 'purchase'
)
WHERE seq IS NOT NULL AND customer_id IS NOT NULL AND txn_date IS NOT NULL AND amount IS NOT NULL
"""
