-- Every export line split at every comma into eight fields and a field count.
-- DuckDB SQL over the tables registered as views under their own names.
WITH split_lines AS (
    SELECT line_id, line, CASE WHEN rtrim(line, ',') = '' THEN CAST([] AS VARCHAR[]) ELSE string_split(rtrim(line, ','), ',') END AS f
    FROM retail_lines
)
SELECT line_id,
    f[1] AS invoice_no,
    f[2] AS stock_code,
    f[3] AS description,
    f[4] AS quantity,
    f[5] AS invoice_date,
    f[6] AS unit_price,
    f[7] AS customer_id,
    f[8] AS country,
    CAST(coalesce(len(f), 0) AS INTEGER) AS field_count,
    line
FROM split_lines
