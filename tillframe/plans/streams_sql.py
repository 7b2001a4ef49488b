"""DuckDB reference SQL for the streaming queries' final results, run against the full tables."""

from tillframe.plans.sales_sql import (
    AMOUNT_RANGE,
    BASIC_MEASURES,
    SALES,
    TIME_RANGE,
    TOTAL_MEASURES,
    parse_timestamp_sql,
    window_start,
)
from tillframe.plans.yields_sql import PLAN_PREDICTIONS

RUNNING_AGGREGATES = " UNION ALL ".join(
    f"""SELECT '{key}' AS dimension, {key} AS key_value, {BASIC_MEASURES}, {AMOUNT_RANGE}, {TIME_RANGE}
        FROM {SALES} GROUP BY {key}"""
    for key in ("region", "user_id", "product_id")
)

BATCH_TOTALS = f"""
SELECT {window_start("arrived_at", 2)} AS batch_start, region, {TOTAL_MEASURES} FROM {SALES} GROUP BY ALL
"""

BATCH_PROGRESS = f"""
SELECT row_number() OVER (ORDER BY batch_start) - 1 AS batch_no, batch_start,
       sum(txn_count)::BIGINT AS event_count, count(*) AS active_regions,
       date_diff('second', min(batch_start) OVER (), batch_start) AS elapsed_seconds
FROM ({BATCH_TOTALS}) GROUP BY batch_start
"""

TUMBLING_SALES = f"""
SELECT size_seconds, {window_start("ts", "size_seconds")} AS window_start,
       window_start + to_seconds(size_seconds) AS window_end, region, {BASIC_MEASURES}
FROM (SELECT *, unnest([10, 20, 30, 60]) AS size_seconds FROM {SALES} WHERE ts IS NOT NULL)
GROUP BY size_seconds, window_start, region
"""

SLIDING_SALES = f"""
SELECT window_start, window_start + INTERVAL 30 SECOND AS window_end, region, {BASIC_MEASURES}
FROM (SELECT *, {window_start("ts", 10)} - to_seconds(unnest([0, 10, 20])) AS window_start
      FROM {SALES} WHERE ts IS NOT NULL)
GROUP BY window_start, region
"""

TRAILING_MINUTES = f"""
SELECT window_end - INTERVAL 60 SECOND AS window_start, window_end, {BASIC_MEASURES}, {AMOUNT_RANGE}
FROM (SELECT *, {window_start("ts", 10)} + to_seconds(unnest(range(10, 70, 10))) AS window_end
      FROM {SALES} WHERE ts IS NOT NULL)
GROUP BY window_end
"""

FRAUD_BURSTS = f"""
SELECT {window_start("ts", 30)} AS window_start, window_start + INTERVAL 30 SECOND AS window_end,
       user_id, {BASIC_MEASURES}, {TIME_RANGE}
FROM {SALES} WHERE user_id IS NOT NULL AND ts IS NOT NULL
GROUP BY window_start, user_id HAVING txn_count > 3
"""

LIVE_DASHBOARD = f"""
SELECT window_start,
       (row_number() OVER (minute ORDER BY count(*) DESC, product_id))::INT AS rank_no,
       product_id, count(*) AS product_count, sum(money)::DOUBLE AS product_total,
       (sum(count(*)) OVER minute)::BIGINT AS window_count,
       (sum(sum(money)) OVER minute)::DOUBLE / sum(count(money)) OVER minute AS window_mean
FROM (SELECT *, {window_start("ts", 60)} AS window_start FROM {SALES} WHERE ts IS NOT NULL)
GROUP BY window_start, product_id
WINDOW minute AS (PARTITION BY window_start)
QUALIFY rank_no <= 3
"""

USER_COUNTERS = f"""
SELECT user_id, {TOTAL_MEASURES}, max(txn_id) FILTER (place = 4) AS alert_txn_id,
       max(arrived_at) FILTER (place = 4) AS alert_at,
       CASE WHEN count(*) > 3 THEN (sum(money) FILTER (place <= 4))::DOUBLE END AS alert_total
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY arrived_at, txn_id) AS place
      FROM {SALES} WHERE user_id IS NOT NULL)
GROUP BY user_id
"""

REGION_HOPS = """
SELECT txn_id, user_id, region, lag(txn_id) OVER arrival AS previous_txn_id,
       lag(region) OVER arrival AS previous_region,
       (epoch_us(ts) - lag(epoch_us(ts)) OVER arrival) / 1e6 AS gap_seconds
FROM (SELECT DISTINCT * FROM shop_transactions
      WHERE user_id IS NOT NULL AND region IS NOT NULL AND ts IS NOT NULL)
WINDOW arrival AS (PARTITION BY user_id ORDER BY arrived_at, txn_id)
QUALIFY region <> previous_region AND abs(gap_seconds) <= 30
"""

ARCHIVED_SALES = f"SELECT DISTINCT * EXCLUDE (money) FROM {SALES}"

AMOUNT_OUTLIERS = f"{ARCHIVED_SALES} WHERE amount > 400"

# DuckDB's JSON parser also accepts NaN, Infinity and trailing commas, so reject those with a regex.
_STANDARD_OBJECT = r"""
    json_valid(payload) AND regexp_matches(payload, '^\s*\{') AND NOT regexp_matches(
        regexp_replace(payload, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[}\]]')
"""

PARSED_MESSAGES = f"""
WITH documents AS (
    SELECT DISTINCT *, CASE WHEN {_STANDARD_OBJECT} THEN payload END AS document FROM txn_messages
), typed AS (
    SELECT *, {parse_timestamp_sql("(document ->> '$.timestamp')")} AS ts,
           CASE WHEN json_type(document, '$.amount') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN try_cast(document ->> '$.amount' AS DOUBLE) END AS amount,
           CASE WHEN document IS NULL THEN 'bad_json' WHEN ts IS NULL THEN 'bad_time'
                WHEN isfinite(amount) THEN 'ok' ELSE 'bad_amount' END AS status,
           CASE WHEN status = 'ok' THEN document END AS sale
    FROM documents
)
SELECT broker_shard, broker_offset, arrived_at, status, CASE WHEN status = 'ok' THEN ts END AS ts,
       sale ->> '$.user_id' AS user_id, sale ->> '$.product_id' AS product_id,
       CASE WHEN status = 'ok' THEN amount END AS amount, sale ->> '$.region' AS region
FROM typed
"""

MESSAGE_SALES = f"""
SELECT {window_start("ts", 60)} AS window_start, region, count(*) AS txn_count,
       sum(amount) AS total_amount, avg(amount) AS mean_amount
FROM ({PARSED_MESSAGES}) WHERE status = 'ok' GROUP BY ALL
"""

_MESSAGE_TOTALS = "count(*) AS txn_count, sum(amount) AS total_amount"

MESSAGE_REPORT = f"""
WITH sales AS (FROM ({PARSED_MESSAGES}) WHERE status = 'ok')
SELECT result, row_no, event_time, user_id, product_id, amount, region, txn_count, total_amount,
       total_amount / txn_count AS mean_amount, min_amount, max_amount, first_ts, last_ts
FROM (SELECT 'high_value' AS result, strftime(ts, '%Y-%m-%d %H:%M:%S') AS event_time, *,
             row_number() OVER (ORDER BY amount DESC, ts, user_id, product_id, region) AS row_no
      FROM sales WHERE amount > 200 QUALIFY row_no <= 10
      UNION ALL BY NAME
      SELECT 'regions' AS result, region, {_MESSAGE_TOTALS}, {AMOUNT_RANGE},
             row_number() OVER (ORDER BY round(sum(amount), 2) DESC, region) AS row_no
      FROM sales GROUP BY region
      UNION ALL BY NAME
      SELECT 'fraud' AS result, user_id, {_MESSAGE_TOTALS}, {TIME_RANGE},
             row_number() OVER (ORDER BY count(*) DESC, user_id) AS row_no
      FROM sales GROUP BY user_id HAVING txn_count > 5
      UNION ALL BY NAME
      SELECT 'top_products' AS result, product_id, {_MESSAGE_TOTALS},
             row_number() OVER (ORDER BY count(*) DESC, product_id) AS row_no
      FROM sales GROUP BY product_id QUALIFY row_no <= 5)
"""

MESSAGE_ALERTS = f"""
WITH sales AS (
    SELECT *, {window_start("ts", 30)} AS window_start FROM ({PARSED_MESSAGES}) WHERE status = 'ok'
)
SELECT 'outlier' AS alert_type, user_id, window_start, broker_shard, broker_offset,
       {_MESSAGE_TOTALS}, {TIME_RANGE}
FROM sales WHERE amount > 400 GROUP BY ALL
UNION ALL BY NAME
SELECT 'burst' AS alert_type, user_id, window_start, {_MESSAGE_TOTALS}, {TIME_RANGE}
FROM sales WHERE user_id IS NOT NULL GROUP BY ALL HAVING txn_count > 3
"""

PLAN_SCORES = f"SELECT * EXCLUDE (scored) FROM ({PLAN_PREDICTIONS})"
