-- The columns of the flat tables that have nulls or NaN.
WITH areas AS (
    SELECT * REPLACE (
        if(isnan(areahectares), NULL, areahectares) AS areahectares,
        if(isnan(geometry_area_m), NULL, geometry_area_m) AS geometry_area_m
    )
    FROM area_features
),
counts AS (
    SELECT 'gas_flows' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM gas_flows
    UNION ALL BY NAME
    SELECT 'fault_rows' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM fault_rows
    UNION ALL BY NAME
    SELECT 'area_features' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM areas
)
SELECT
    table_name,
    column_name,
    CASE
        WHEN column_name IN ('areahectares', 'geometry_area_m') THEN 'double'
        WHEN column_name = 'geom' THEN 'binary'
        ELSE 'string'
    END AS data_type,
    row_count,
    row_count - filled AS missing,
    (row_count - filled) / row_count AS missing_share
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (table_name, row_count)) INTO NAME column_name VALUE filled)
WHERE filled < row_count
