"""The catalog jobs restated in plain SQL over the relations ``meta_tables``,
``meta_columns`` and ``meta_keys``. The tests run it with DuckDB and compare it with the
DataFrame jobs of ``strataudit.jobs.loans``."""

# History tables with a staging twin, schema like ODS_% and table like %report%.
REPORT_TABLE_PAIRS = """
SELECT h.table_schema AS ods_schema, h.table_name AS ods_table,
       s.table_schema AS stg_schema, s.table_name AS stg_table
FROM meta_tables h
JOIN meta_tables s
  ON lower(s.table_schema) = 'stg_' || lower(substr(h.table_schema, 5))
 AND lower(s.table_name) = lower(h.table_name)
WHERE lower(substr(h.table_schema, 1, 4)) = 'ods_'
  AND h.table_schema ILIKE 'ODS_%'
  AND h.table_name ILIKE '%report%'
  AND NOT (h.table_schema = s.table_schema AND h.table_name = s.table_name)
"""

# Every catalogued column with its text flag, declared length, key position and role.
COLUMN_ROLES = """
WITH k AS (
  SELECT table_schema, table_name, column_name, min(ordinal_position) AS key_position
  FROM meta_keys GROUP BY table_schema, table_name, column_name
), c AS (
  SELECT *, (lower(data_type) LIKE 'char%' OR lower(data_type) LIKE 'varchar%'
             OR lower(data_type) LIKE 'long varchar%') AS is_text
  FROM meta_columns
)
SELECT c.table_schema, c.table_name, c.column_name,
       CAST(c.ordinal_position AS INTEGER) AS ordinal_position,
       c.is_text,
       CAST(CASE WHEN c.is_text THEN c.character_maximum_length END AS BIGINT) AS declared_length,
       CAST(k.key_position AS INTEGER) AS key_position,
       CASE WHEN lower(c.column_name) IN ('tech_load_ts', 'tech_job_id', 'tech_is_deleted') THEN 'technical'
            WHEN k.key_position IS NOT NULL THEN 'key'
            ELSE 'business' END AS role,
       lower(c.column_name) = 'tech_is_deleted' AS is_deleted_flag
FROM c LEFT JOIN k USING (table_schema, table_name, column_name)
"""

# Columns missing on one side of a history/staging pair, or typed differently.
LAYER_COLUMN_DIFFERENCES = """
WITH pairs AS (
  SELECT h.table_schema AS ods_schema, h.table_name AS ods_table,
         s.table_schema AS stg_schema, s.table_name AS stg_table
  FROM meta_tables h
  JOIN meta_tables s
    ON lower(s.table_schema) = 'stg_' || lower(substr(h.table_schema, 5))
   AND lower(s.table_name) = lower(h.table_name)
  WHERE lower(substr(h.table_schema, 1, 4)) = 'ods_'
    AND NOT (h.table_schema = s.table_schema AND h.table_name = s.table_name)
), cols AS (
  SELECT DISTINCT ON (table_schema, table_name, column_name) table_schema, table_name, column_name, data_type
  FROM meta_columns
  WHERE lower(column_name) NOT IN ('tech_load_ts', 'tech_job_id', 'tech_is_deleted')
), h AS (
  SELECT p.*, lower(c.column_name) AS lc, c.column_name AS h_name, c.data_type AS ods_type
  FROM pairs p JOIN cols c ON c.table_schema = p.ods_schema AND c.table_name = p.ods_table
), s AS (
  SELECT p.*, lower(c.column_name) AS lc, c.column_name AS s_name, c.data_type AS stg_type
  FROM pairs p JOIN cols c ON c.table_schema = p.stg_schema AND c.table_name = p.stg_table
), j AS (
  SELECT coalesce(h.ods_schema, s.ods_schema) AS ods_schema, coalesce(h.ods_table, s.ods_table) AS ods_table,
         coalesce(h.h_name, s.s_name) AS column_name, h.ods_type, s.stg_type,
         CASE WHEN s.s_name IS NULL THEN 'only_ods'
              WHEN h.h_name IS NULL THEN 'only_stg'
              WHEN lower(h.ods_type) <> lower(s.stg_type) THEN 'type_differs' END AS issue
  FROM h FULL OUTER JOIN s
    ON h.ods_schema = s.ods_schema AND h.ods_table = s.ods_table
   AND h.stg_schema = s.stg_schema AND h.stg_table = s.stg_table AND h.lc = s.lc
)
SELECT * FROM j WHERE issue IS NOT NULL
"""
