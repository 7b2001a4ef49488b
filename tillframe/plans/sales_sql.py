"""DuckDB reference SQL for the sales queries, run against views named after the tables."""

# Sales with non-finite amounts set to null. ``money`` is the amount as an exact decimal.
SALES = """(
    SELECT *, amount::DECIMAL(38, 2) AS money
    FROM (SELECT * REPLACE (CASE WHEN isfinite(amount) THEN amount END AS amount)
          FROM shop_transactions)
)"""
TOTAL_MEASURES = "count(*) AS txn_count, sum(money)::DOUBLE AS total_amount"
BASIC_MEASURES = f"{TOTAL_MEASURES}, sum(money)::DOUBLE / count(money) AS mean_amount"
AMOUNT_RANGE = "min(amount) AS min_amount, max(amount) AS max_amount"
TIME_RANGE = "min(ts) AS first_ts, max(ts) AS last_ts"


def window_start(ts_col: str, size_seconds: int | str) -> str:
    """Build SQL for the start of the tumbling window containing a timestamp."""
    size_us = f"({size_seconds} * 1000000::BIGINT)"
    return f"({ts_col} - to_microseconds((epoch_us({ts_col}) % {size_us} + {size_us}) % {size_us}))"


def parse_timestamp_sql(expr: str) -> str:
    """Build SQL that parses an ISO timestamp string, returning null if it is invalid."""
    pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
    return f"""CASE WHEN regexp_full_match({expr}, '{pattern}') AND {expr} NOT LIKE '0000%'
               THEN try_cast({expr} AS TIMESTAMP) END"""


def _rank_sql(query: str, order_by: str, first: int | None = None) -> str:
    qualify = f"QUALIFY rank_no <= {first}" if first else ""
    return f"SELECT row_number() OVER (ORDER BY {order_by}) AS rank_no, * FROM ({query}) {qualify}"


def _users_by_count_sql(count_threshold: int, first: int | None = None) -> str:
    query = f"""SELECT user_id, {BASIC_MEASURES}, {TIME_RANGE} FROM {SALES}
                GROUP BY user_id HAVING txn_count > {count_threshold}"""
    return _rank_sql(query, "txn_count DESC, user_id", first)


def _products_by_count_sql(first: int) -> str:
    query = f"SELECT product_id, {BASIC_MEASURES} FROM {SALES} GROUP BY product_id"
    return _rank_sql(query, "txn_count DESC, product_id", first)


HIGH_VALUE_TRANSACTIONS = f"""
SELECT txn_id, ts, user_id, product_id, amount, region FROM {SALES} WHERE amount > 200
"""

TOP_TRANSACTIONS = f"""
SELECT rank_no, strftime(ts, '%Y-%m-%d %H:%M:%S') AS event_time, user_id, product_id, amount, region
FROM ({_rank_sql(HIGH_VALUE_TRANSACTIONS, "amount DESC, txn_id", 10)})
"""

GLOBAL_METRICS = f"SELECT {BASIC_MEASURES}, {AMOUNT_RANGE}, {TIME_RANGE} FROM {SALES}"

SALES_BY_REGION = f"SELECT region, {BASIC_MEASURES} FROM {SALES} GROUP BY region"

REGION_SALES_RANKED = f"""
SELECT region, row_number() OVER (ORDER BY sum(money) DESC, region) AS rank_no,
       {BASIC_MEASURES}, {AMOUNT_RANGE}
FROM {SALES} GROUP BY region
"""

PRODUCT_SALES_BY_REGION = f"""
SELECT region, product_id, count(*) AS txn_count, {TIME_RANGE} FROM shop_transactions GROUP BY ALL
"""

SALES_PER_SECOND = f"""
SELECT strftime(ts, '%Y-%m-%d %H:%M:%S') AS event_time, region, {BASIC_MEASURES} FROM {SALES} GROUP BY ALL
"""

SUSPICIOUS_USERS = (
    f"SELECT user_id, * EXCLUDE (user_id) FROM ({_users_by_count_sql(3)})"
)

MOST_ACTIVE_USERS = _users_by_count_sql(3, first=10)

TOP_PRODUCTS = _products_by_count_sql(5)

TOP_SPENDERS = f"""
SELECT (row_number() OVER (ORDER BY sum(money) DESC, user_id))::INT AS rank_no,
       user_id, sum(money)::DOUBLE AS total_amount, count(*) AS txn_count
FROM {SALES} WHERE user_id IS NOT NULL AND amount IS NOT NULL
GROUP BY user_id QUALIFY rank_no <= 5
"""

TOP_PRODUCTS_BY_REGION = f"""
SELECT region,
       (row_number() OVER (PARTITION BY region ORDER BY count(*) DESC, product_id))::INT AS rank_no,
       product_id, {BASIC_MEASURES},
       100 * count(*) / sum(count(*)) OVER (PARTITION BY region) AS share_percent
FROM {SALES} GROUP BY region, product_id QUALIFY rank_no <= 5
"""

TRAILING_METRICS = f"""
SELECT (SELECT max(ts) FROM shop_transactions) AS as_of,
       {BASIC_MEASURES}, {AMOUNT_RANGE}, min(ts) AS first_ts
FROM {SALES} WHERE ts > (SELECT max(ts) FROM shop_transactions) - INTERVAL 60 SECOND
"""

TRANSACTION_REPORT = f"""
SELECT result, rank_no AS row_no, event_time, user_id, product_id, amount, region,
       txn_count, total_amount, mean_amount, min_amount, max_amount, first_ts, last_ts
FROM (SELECT 'high_value' AS result, * FROM ({TOP_TRANSACTIONS})
      UNION ALL BY NAME SELECT 'regions' AS result, * FROM ({REGION_SALES_RANKED})
      UNION ALL BY NAME SELECT 'fraud' AS result, * FROM ({_users_by_count_sql(5)})
      UNION ALL BY NAME SELECT 'top_products' AS result, * FROM ({TOP_PRODUCTS}))
"""

SALES_DASHBOARD = f"""
SELECT panel, rank_no AS row_no, coalesce(region, user_id, product_id) AS label,
       txn_count, total_amount, mean_amount, min_amount, max_amount, first_ts, last_ts
FROM (SELECT 'overall' AS panel, 1 AS rank_no, * FROM ({GLOBAL_METRICS})
      UNION ALL BY NAME
      SELECT 'regions' AS panel, * FROM ({_rank_sql(SALES_BY_REGION, "total_amount DESC, region")})
      UNION ALL BY NAME SELECT 'active_users' AS panel, * FROM ({MOST_ACTIVE_USERS})
      UNION ALL BY NAME SELECT 'top_products' AS panel, * FROM ({_products_by_count_sql(3)}))
"""

USER_SESSIONS = f"""
WITH marked AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY user_id ORDER BY ts) + INTERVAL 5 MINUTE AS after_gap
    FROM {SALES} WHERE user_id IS NOT NULL AND ts IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY user_id ORDER BY ts) AS session_no
    FROM marked
)
SELECT user_id, min(ts) AS session_start, max(ts) + INTERVAL 5 MINUTE AS session_end, {TOTAL_MEASURES}
FROM numbered GROUP BY user_id, session_no
"""

_DEDUPLICATED_USER_SALES = (
    f"(SELECT DISTINCT * FROM {SALES} WHERE user_id IS NOT NULL AND ts IS NOT NULL)"
)

USER_RUNNING_TOTALS = f"""
SELECT txn_id, user_id, ts, row_number() OVER history AS running_count,
       (sum(coalesce(money, 0)) OVER history)::DOUBLE AS running_total,
       (epoch_us(ts) - lag(epoch_us(ts)) OVER history) / 1e6 AS gap_seconds
FROM {_DEDUPLICATED_USER_SALES}
WINDOW history AS (PARTITION BY user_id ORDER BY ts, txn_id)
"""

ROLLING_FRAUD_FLAGS = f"""
SELECT txn_id, user_id, ts, count(*) OVER span AS span_count,
       (sum(money) OVER span)::DOUBLE AS span_total, min(ts) OVER span AS span_first_ts
FROM {_DEDUPLICATED_USER_SALES}
WINDOW span AS (PARTITION BY user_id ORDER BY epoch_us(ts) RANGE 29999999 PRECEDING)
QUALIFY span_count > 3
"""

USER_RISK_PROFILE = f"""
WITH users AS (
    SELECT user_id, {TOTAL_MEASURES}, count(*) FILTER (amount > 400) AS outlier_count,
           count(DISTINCT region) AS region_count
    FROM {SALES} WHERE user_id IS NOT NULL GROUP BY user_id
), bursts AS (
    SELECT user_id, count(*) FILTER (sales > 3) AS burst_windows, max(sales) AS peak
    FROM (SELECT user_id, {window_start("ts", 30)}, count(ts) AS sales FROM {SALES} GROUP BY ALL)
    GROUP BY user_id
), sessions AS (SELECT user_id, count(*) AS session_count FROM ({USER_SESSIONS}) GROUP BY user_id)
SELECT users.*, burst_windows, peak AS peak_window_count,
       coalesce(session_count, 0) AS session_count
FROM users JOIN bursts USING (user_id) LEFT JOIN sessions USING (user_id)
"""

WATERMARK_LOSS = f"""
WITH seen AS (
    SELECT *, max(ts) OVER (ORDER BY arrived_at) AS latest FROM {SALES} WHERE ts IS NOT NULL
), judged AS (
    SELECT *, {window_start("ts", 10)} + to_seconds(10 + delay_seconds) <= latest AS late
    FROM (SELECT *, unnest([0, 5, 30, 60, 600, 3600]) AS delay_seconds FROM seen)
)
SELECT delay_seconds, region, count(*) AS txn_count, count(*) FILTER (late) AS late_count,
       100 * late_count / txn_count AS late_percent,
       coalesce(sum(money) FILTER (late), 0)::DOUBLE AS late_amount
FROM judged GROUP BY delay_seconds, region
"""

_PARSED_RECORDS = rf"""(
    SELECT *, CASE WHEN txn_id IS NULL THEN 'missing_id' WHEN ts IS NULL THEN 'bad_time'
                   WHEN amount IS NULL THEN 'bad_amount' ELSE 'ok' END AS status
    FROM (SELECT * REPLACE (CASE WHEN regexp_full_match(amount, '-?\d{{1,12}}(\.\d\d?)?')
                                 THEN try_cast(amount AS DOUBLE) END AS amount),
                 {parse_timestamp_sql("event_time")} AS ts
          FROM txn_records)
)"""

LOADED_RECORDS = f"""
SELECT record_id, status, txn_id, ts, user_id, product_id, amount, region FROM {_PARSED_RECORDS}
"""

UPLOAD_QUALITY_REPORT = f"""
SELECT source_file, count(*) AS record_count,
       count(*) FILTER (status = 'ok') AS ok_count,
       count(*) FILTER (status = 'missing_id') AS missing_id_count,
       count(*) FILTER (status = 'bad_time') AS bad_time_count,
       count(*) FILTER (status = 'bad_amount') AS bad_amount_count,
       count(DISTINCT txn_id) FILTER (status = 'ok') AS distinct_txns,
       count(DISTINCT txn_id) FILTER (status = 'ok' AND landed) AS landed_txns,
       min(ts) FILTER (status = 'ok') AS first_ts, max(ts) FILTER (status = 'ok') AS last_ts
FROM (SELECT *, txn_id IN (SELECT txn_id FROM shop_transactions) AS landed FROM {_PARSED_RECORDS})
GROUP BY source_file
"""

MERGED_TRANSACTIONS = f"""
WITH applied AS (
    SELECT txn_id, ts, user_id, product_id, amount, region FROM {_PARSED_RECORDS}
    WHERE status = 'ok' QUALIFY record_id = max(record_id) OVER (PARTITION BY txn_id)
)
SELECT *, if(txn_id IN (SELECT txn_id FROM shop_transactions), 'updated', 'inserted') AS action
FROM applied
UNION
SELECT txn_id, ts, user_id, product_id, amount, region, 'kept'
FROM {SALES} WHERE txn_id NOT IN (SELECT txn_id FROM applied)
"""

LEDGER_REPORT = f"""
WITH ledger AS ({MERGED_TRANSACTIONS})
FROM (WITH shop_transactions AS (FROM ledger) {TRANSACTION_REPORT})
"""
