-- Records with stripped country and valid typed price.
-- DuckDB SQL over the tables registered as views under their own names.
WITH split_lines AS (
    SELECT line_id, line, CASE WHEN rtrim(line, ',') = '' THEN CAST([] AS VARCHAR[]) ELSE string_split(rtrim(line, ','), ',') END AS f
    FROM retail_lines
),
records AS (
    SELECT line_id, f,
        regexp_replace(f[8], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS country_clean,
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
        END AS parsed_price
    FROM split_lines
    WHERE len(f) >= 8 AND f[1] <> 'InvoiceNo'
)
SELECT line_id, f[1] AS invoice_no, f[2] AS stock_code, f[3] AS description, f[4] AS quantity,
    f[5] AS invoice_date, f[6] AS unit_price, f[7] AS customer_id, country_clean AS country,
    CASE WHEN parsed_price IS NOT NULL AND NOT isnan(parsed_price) AND parsed_price >= 0 THEN parsed_price END AS price
FROM records
WHERE country_clean <> ''
