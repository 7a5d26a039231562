-- Gaps in the invoice numbers over the three sources.
-- DuckDB SQL over the tables registered as views under their own names.
WITH texts AS (
    SELECT split_part(line, ',', 1) AS t FROM retail_lines
    UNION ALL SELECT split_part(line, ',', 1) FROM retail_feed
    UNION ALL SELECT invoice_no FROM retail_records
),
stripped AS (SELECT regexp_replace(t, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t FROM texts),
numbers AS (
    SELECT DISTINCT CAST(ltrim(t, 'C') AS BIGINT) AS number FROM stripped WHERE regexp_full_match(t, 'C?[0-9]{1,18}')
),
following AS (SELECT number, lead(number) OVER (ORDER BY number) AS next FROM numbers)
SELECT number + 1 AS first_missing, next - 1 AS last_missing, next - number - 1 AS missing_count
FROM following WHERE next > number + 1
