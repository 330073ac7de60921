"""DuckDB SQL for the queries in :mod:`holdfast.plans.ingest`, with default parameters."""

from holdfast.plans.features_sql import LINE_COLUMNS, TRAIN_TEST_SETS

# One row per line in ``{archive}`` and column in ``{columns}``, with field text and error flags.
# ``{header}`` and ``{field}`` are SQL expressions that can normalize the raw headers and values.
VALIDATED_FIELDS_TEMPLATE = r"""
WITH split_lines AS (
    SELECT *, CASE WHEN regexp_full_match(terminated, '(?:' || pattern || ')*') THEN [
               CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END
               FOR f IN regexp_extract_all(terminated, pattern, 1)
           ] END AS fields
    FROM (
        SELECT *, line_text || '{separator}' AS terminated,
               '("(?:[^"]|"")*"|[^"{separator}][^{separator}]*|){separator}' AS pattern
        FROM {archive}
    )
), cells AS (
    SELECT body.file_name, body.line_no, body.line_text, body.fields, {header} AS header,
           unnest(string_split('{columns}', ', ')) AS name
    FROM split_lines body
    LEFT JOIN (SELECT * FROM split_lines WHERE line_no = 1) head USING (file_name)
    WHERE body.line_no <> 1 AND body.line_text <> ''
), texts AS (
    SELECT *, fields[list_position(header, name)] AS field,
           CASE WHEN field NOT IN ('', 'NaN', 'NA', 'NULL') THEN {field} END AS text
    FROM cells
)
SELECT file_name, line_no, line_text, name, text, strpos('{columns}', name) AS place,
       len([h FOR h IN header IF h = name]) IS DISTINCT FROM 1 AS bad_header,
       len(fields) IS DISTINCT FROM len(header) AS bad_shape,
       text IS NOT NULL AND NOT CASE
           WHEN name LIKE 'date%' THEN
               regexp_full_match(text, '\d\d\d\d-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
               AND coalesce(year(try_cast(text[:10] AS DATE)), 0) > 0
           WHEN name LIKE '%id' THEN
               regexp_full_match(text, '[+-]?\d+') AND try_cast(text AS BIGINT) IS NOT NULL
           WHEN name = 'sales_net' THEN
               regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)')
               AND coalesce(abs(try_cast(text AS DECIMAL(38, 4))) < 100000000000000, false)
           WHEN name = 'quantity' THEN
               regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)')
               AND coalesce(isfinite(try_cast(text AS DOUBLE)), false)
           ELSE true
       END AS bad_value
FROM texts
"""

RAW_FIELD_EXPRESSIONS = {"header": "head.fields", "field": "field"}

SALES_FIELDS = VALIDATED_FIELDS_TEMPLATE.format(
    archive="transaction_export",
    separator=";",
    columns=LINE_COLUMNS,
    **RAW_FIELD_EXPRESSIONS,
)

RATING_FIELDS = VALIDATED_FIELDS_TEMPLATE.format(
    archive="relation_export",
    separator=",",
    columns="client_id, quali_relation",
    **RAW_FIELD_EXPRESSIONS,
)

NORMALIZED_SALES_FIELDS = VALIDATED_FIELDS_TEMPLATE.format(
    archive="transaction_export",
    separator=";",
    columns=LINE_COLUMNS,
    header="""CASE WHEN list_contains(head.fields, 'client_id') THEN head.fields
                   ELSE [if(h = 'account', 'client_id', h) FOR h IN head.fields] END""",
    field=r"""CASE WHEN name LIKE 'date%'
                       THEN regexp_replace(field, '^(\d\d)/(\d\d)/(\d{4})', '\3-\2-\1')
                   WHEN name IN ('sales_net', 'quantity') THEN replace(field, ',', '.')
                   ELSE field END""",
)

TYPED_VALUES = """
       try_cast((max(text) FILTER (name = 'date_order'))[:10] AS DATE) AS date_order,
       try_cast((max(text) FILTER (name = 'date_invoice'))[:10] AS DATE) AS date_invoice,
       try_cast(max(text) FILTER (name = 'product_id') AS BIGINT) AS product_id,
       try_cast(max(text) FILTER (name = 'client_id') AS BIGINT) AS client_id,
       try_cast(max(text) FILTER (name = 'sales_net') AS DECIMAL(18, 4)) AS sales_net,
       try_cast(max(text) FILTER (name = 'quantity') AS DOUBLE) AS quantity,
       max(text) FILTER (name = 'order_channel') AS order_channel,
       try_cast(max(text) FILTER (name = 'branch_id') AS BIGINT) AS branch_id
"""

INGEST_TRANSACTION_FILES = f"""
SELECT file_name, {TYPED_VALUES}
FROM ({SALES_FIELDS})
GROUP BY file_name, line_no
HAVING NOT bool_or(bad_header OR bad_shape OR bad_value)
"""

REJECTED_TRANSACTION_LINES = f"""
SELECT file_name, line_text,
       CASE WHEN bool_or(bad_header) THEN 'bad_header'
            WHEN bool_or(bad_shape) THEN 'bad_shape'
            ELSE 'bad_value' END AS reason,
       CASE WHEN reason = 'bad_value' THEN arg_min(name, place) FILTER (bad_value) END AS bad_column
FROM ({SALES_FIELDS})
GROUP BY file_name, line_no, line_text
HAVING bool_or(bad_header OR bad_shape OR bad_value)
"""

RECOVER_REJECTED_LINES = f"""
WITH rejected AS (
    SELECT DISTINCT file_name, line_no, line_text
    FROM ({SALES_FIELDS}) WHERE bad_header OR bad_shape OR bad_value
), readable AS (
    SELECT file_name, line_no, true AS fits, {TYPED_VALUES}
    FROM ({NORMALIZED_SALES_FIELDS})
    GROUP BY file_name, line_no
    HAVING NOT bool_or(bad_header OR bad_shape OR bad_value)
)
SELECT file_name, line_text, fits IS NOT NULL AS recovered, {LINE_COLUMNS}
FROM rejected LEFT JOIN readable USING (file_name, line_no)
"""

CONFORM_SALES_TABLE = """
SELECT o_orderdate::DATE AS date_order, l_shipdate::DATE AS date_invoice,
       l_partkey::BIGINT AS product_id, o_custkey::BIGINT AS client_id,
       CASE WHEN l_returnflag = 'R' THEN -amount ELSE amount END AS sales_net,
       CASE WHEN NOT isnan(l_quantity) THEN l_quantity END AS quantity,
       NULL::VARCHAR AS order_channel, l_suppkey::BIGINT AS branch_id
FROM (SELECT *, try_cast(l_extendedprice::VARCHAR AS DECIMAL(18, 4)) AS amount FROM lineitem)
LEFT JOIN orders ON o_orderkey = l_orderkey
WHERE isinf(l_quantity) IS NOT TRUE AND (amount IS NOT NULL OR isnan(l_extendedprice) IS NOT FALSE)
"""

INGEST_RELATIONSHIP_FILES = f"""
SELECT file_name,
       try_cast(max(text) FILTER (name = 'client_id') AS BIGINT) AS client_id,
       max(text) FILTER (name = 'quali_relation') AS quali_relation
FROM ({RATING_FIELDS})
GROUP BY file_name, line_no
HAVING NOT bool_or(bad_header OR bad_shape OR bad_value)
"""

TRAINING_SETS_FROM_FILES = f"""
WITH transaction_lines AS MATERIALIZED (
    SELECT * FROM ({INGEST_TRANSACTION_FILES}) WHERE date_order < DATE '2025-10-01'
)
SELECT * FROM ({TRAIN_TEST_SETS})
"""
