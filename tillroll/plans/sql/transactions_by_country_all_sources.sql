-- Invoice lines per country summed over export lines, split records and the feed.
-- DuckDB SQL over the tables registered as views under their own names.
WITH lines_split AS (
    SELECT CASE WHEN rtrim(line, ',') = '' THEN CAST([] AS VARCHAR[]) ELSE string_split(rtrim(line, ','), ',') END AS f FROM retail_lines
    UNION ALL
    SELECT CASE WHEN rtrim(line, ',') = '' THEN CAST([] AS VARCHAR[]) ELSE string_split(rtrim(line, ','), ',') END AS f FROM retail_feed
),
countries AS (
    SELECT regexp_replace(f[8], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS country
    FROM lines_split
    WHERE len(f) >= 8 AND f[1] <> 'InvoiceNo'
    UNION ALL
    SELECT coalesce(regexp_replace(country, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS country
    FROM retail_records
    WHERE invoice_no IS DISTINCT FROM 'InvoiceNo'
)
SELECT country, CAST(count(*) AS BIGINT) AS transaction_count
FROM countries
WHERE country <> ''
GROUP BY country
