-- Feed lines that give no price, with the first test they fail.
-- DuckDB SQL over the tables registered as views under their own names.
WITH split_lines AS (
    SELECT feed_offset, arrived_at, line, CASE WHEN rtrim(line, ',') = '' THEN CAST([] AS VARCHAR[]) ELSE string_split(rtrim(line, ','), ',') END AS f
    FROM retail_feed
),
classified AS (
    SELECT feed_offset, arrived_at, line, f,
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
),
reasons AS (
    SELECT feed_offset, arrived_at, line,
        CASE
            WHEN len(f) < 8 THEN 'short'
            WHEN f[1] = 'InvoiceNo' THEN 'header'
            WHEN price IS NULL THEN 'malformed_price'
            WHEN country = '' THEN 'blank_country'
            WHEN price < 0 THEN 'negative_price'
            WHEN isnan(price) THEN 'nan_price'
            ELSE 'accepted'
        END AS reason
    FROM classified
)
SELECT feed_offset, arrived_at, line, reason
FROM reasons
WHERE reason <> 'accepted'
