-- Invoice lines and cancelled invoice lines per country.
-- DuckDB SQL over the tables registered as views under their own names.
WITH split_lines AS (
    SELECT line_id, file_name, line, CASE WHEN rtrim(line, ',') = '' THEN CAST([] AS VARCHAR[]) ELSE string_split(rtrim(line, ','), ',') END AS f
    FROM retail_lines
),
records AS (
    SELECT line_id, file_name, line, f,
        regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS stock_code,
        regexp_replace(f[7], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS customer_id,
        regexp_replace(f[8], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS country,
        CASE
            WHEN NOT regexp_matches(regexp_replace(f[6], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[+-]?(NaN|Infinity|([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[fFdD]?|0[xX]([0-9a-fA-F]+[.]?|[0-9a-fA-F]*[.][0-9a-fA-F]+)[pP][+-]?[0-9]+[fFdD]?)$') THEN NULL
            WHEN regexp_matches(regexp_replace(f[6], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[+-]?NaN$') THEN CAST('NaN' AS DOUBLE)
            WHEN regexp_matches(regexp_replace(f[6], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^-Infinity$') THEN CAST('-Infinity' AS DOUBLE)
            WHEN regexp_matches(regexp_replace(f[6], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[+]?Infinity$') THEN CAST('Infinity' AS DOUBLE)
            WHEN regexp_matches(regexp_replace(f[6], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '^[+-]?0[xX]') THEN
                (CASE WHEN starts_with(regexp_replace(f[6], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '-') THEN -1.0 ELSE 1.0 END)
                * CAST(TRY_CAST('0x' || regexp_extract(regexp_replace(f[6], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '0[xX]([0-9a-fA-F]*)', 1)
                                || regexp_extract(regexp_replace(f[6], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[.]([0-9a-fA-F]*)', 1) AS UBIGINT) AS DOUBLE)
                * pow(2.0, TRY_CAST(regexp_extract(regexp_replace(f[6], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[pP]([+-]?[0-9]+)', 1) AS INTEGER)
                           - 4 * length(regexp_extract(regexp_replace(f[6], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[.]([0-9a-fA-F]*)', 1)))
            ELSE TRY_CAST(regexp_replace(regexp_replace(f[6], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[fFdD]$', '') AS DOUBLE)
        END AS price
    FROM split_lines
    WHERE coalesce(len(f), 0) >= 8 AND f[1] <> 'InvoiceNo'
)
SELECT country,
    CAST(count(*) AS BIGINT) AS transaction_count,
    CAST(count(*) FILTER (WHERE starts_with(regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), 'C')) AS BIGINT) AS cancellation_count,
    count(*) FILTER (WHERE starts_with(regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), 'C')) / count(*) AS cancellation_share
FROM records
WHERE country <> ''
GROUP BY country
