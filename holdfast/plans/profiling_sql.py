"""DuckDB SQL for the exact queries in :mod:`holdfast.plans.profiling`, with default parameters."""

from holdfast.plans.features_sql import LINE_COLUMNS, PURCHASES

LINES_WITHOUT_NAN = """
SELECT * EXCLUDE (load_date) REPLACE (CASE WHEN NOT isnan(quantity) THEN quantity END AS quantity)
FROM transaction_lines
"""

TRANSACTION_PROFILE_REPORT = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, '{data_type}' AS data_type, count(*) AS row_count,
           count({name}) AS non_null_count, avg(({name} IS NULL)::INT) AS null_fraction,
           CASE WHEN '{data_type}' = 'bigint' THEN count(DISTINCT {name}) END AS distinct_count
    FROM ({LINES_WITHOUT_NAN})
    """
    for name, data_type in {
        "date_order": "date",
        "date_invoice": "date",
        "product_id": "bigint",
        "client_id": "bigint",
        "sales_net": "decimal(18,4)",
        "quantity": "double",
        "order_channel": "string",
        "branch_id": "bigint",
    }.items()
)

EARLIEST_LINES = f"""
SELECT (row_number() OVER (ORDER BY {LINE_COLUMNS}))::INT AS row_no, {LINE_COLUMNS}
FROM ({LINES_WITHOUT_NAN})
QUALIFY row_no <= 10
"""

NUMERIC_SUMMARY = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(x) AS value_count, avg(x) AS mean,
           stddev_samp(x) AS std_dev, min(x) AS min_value, quantile_cont(x, 0.25) AS p25,
           quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max_value
    FROM (SELECT {name}::DOUBLE AS x FROM ({LINES_WITHOUT_NAN}))
    """ for name in ("product_id", "client_id", "sales_net", "quantity", "branch_id"))

RETURN_LINE_SHARE = """
SELECT count(*) AS line_count,
       count(*) FILTER (sales_net > 0) AS purchase_lines,
       count(*) FILTER (sales_net < 0) AS return_lines,
       count(*) FILTER (sales_net = 0 OR sales_net IS NULL) AS other_lines,
       return_lines / nullif(line_count, 0) AS return_share
FROM transaction_lines
"""

VALUE_FREQUENCIES = """
SELECT column_name, value_text, count(*) AS row_count,
       rank() OVER (PARTITION BY column_name ORDER BY count(*) DESC) AS frequency_rank
FROM (
    SELECT 'order_channel' AS column_name, order_channel AS value_text FROM transaction_lines
    UNION ALL SELECT 'client_id', client_id::VARCHAR FROM transaction_lines
    UNION ALL SELECT 'quali_relation', quali_relation FROM client_relations
)
WHERE value_text IS NOT NULL
GROUP BY column_name, value_text
"""

ENTITY_LINE_COUNTS = """
SELECT column_name, entity_id, count(*) AS line_count
FROM (SELECT branch_id, client_id, product_id FROM transaction_lines)
UNPIVOT (entity_id FOR column_name IN (branch_id, client_id, product_id))
GROUP BY column_name, entity_id
"""

DISTINCT_ENTITY_COUNTS = """
SELECT period, count(*) AS line_count, count(DISTINCT client_id) AS clients,
       count(DISTINCT product_id) AS products, count(DISTINCT branch_id) AS branches
FROM (SELECT *, unnest([strftime(date_order, '%Y-%m'), 'all']) AS period FROM transaction_lines)
WHERE period IS NOT NULL
GROUP BY period
UNION ALL
SELECT 'all', 0, 0, 0, 0 FROM transaction_lines HAVING count(*) = 0
"""

TOP_ENTITIES = f"""
SELECT column_name,
       (row_number() OVER (PARTITION BY column_name ORDER BY line_count DESC, entity_id))::INT
           AS place,
       entity_id, line_count
FROM ({ENTITY_LINE_COUNTS})
QUALIFY place <= 30
"""

REPEATED_LINE_REPORT = f"""
SELECT load_date, count(*) AS line_count,
       count(*) FILTER (resent) AS resent_lines,
       count(*) FILTER (NOT resent AND copy_no > 1) AS doubled_lines,
       coalesce(sum(sales_net) FILTER (copy_no > 1), 0) AS surplus_sales_net
FROM (
    SELECT *, load_date > min(load_date) OVER equal_lines AS resent,
           row_number() OVER equal_lines AS copy_no
    FROM transaction_lines
    WINDOW equal_lines AS (PARTITION BY {LINE_COLUMNS} ORDER BY load_date)
)
GROUP BY load_date
"""

DELIVERY_DELAY_PROFILE = f"""
SELECT *, sum(line_count) OVER by_then / sum(line_count) OVER () AS line_share_cum,
       (sum(sales_net) OVER by_then)::DOUBLE / (sum(sales_net) OVER ())::DOUBLE AS sales_share_cum
FROM (
    SELECT (load_date - date_order)::INT AS delay_days, count(*) AS line_count,
           sum(sales_net) AS sales_net
    FROM ({PURCHASES}) GROUP BY delay_days
)
WINDOW by_then AS (ORDER BY delay_days)
"""

UNMATCHED_KEY_REPORT = " UNION ALL ".join(
    f"""
    SELECT '{lookup}' AS lookup_table,
           count(*) - count({key}) AS null_key_lines,
           count({key}) AS unmatched_lines,
           count(DISTINCT {key}) AS unmatched_keys,
           (SELECT count(DISTINCT {key}) FROM {lookup} ANTI JOIN transaction_lines USING ({key}))
               AS unused_keys,
           (SELECT count({key}) FROM (SELECT {key} FROM {lookup} GROUP BY 1 HAVING count(*) > 1))
               AS repeated_keys
    FROM transaction_lines ANTI JOIN {lookup} USING ({key})
    """
    for lookup, key in {
        "client_relations": "client_id",
        "client_accounts": "client_id",
        "product_catalog": "product_id",
        "branch_directory": "branch_id",
    }.items()
)
