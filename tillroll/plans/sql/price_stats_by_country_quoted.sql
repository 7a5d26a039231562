-- Valid unit-price statistics per country, fields read as quoted CSV.
-- DuckDB SQL over the tables registered as views under their own names.
WITH tokens AS (
    SELECT line_id, line, list_transform(regexp_extract_all(line, '("(?:[^"]|"")*"(?:[^,"][^,]*)?|[^,"][^,]*|)(?:,|$)', 1), lambda t: CASE WHEN starts_with(t, '"') THEN replace(regexp_extract(t, '^"((?:[^"]|"")*)"', 1), '""', '"') || regexp_extract(t, '^"(?:[^"]|"")*"(.*)$', 1) ELSE t END) AS q
    FROM retail_lines
),
split_lines AS (
    SELECT line_id, line,
        CASE
            WHEN NOT contains(line, '"') THEN CASE WHEN rtrim(line, ',') = '' THEN CAST([] AS VARCHAR[]) ELSE string_split(rtrim(line, ','), ',') END
            WHEN regexp_full_match(line, '(?:"(?:[^"]|"")*"(?:[^,"][^,]*)?|[^,"][^,]*|)(?:,(?:"(?:[^"]|"")*"(?:[^,"][^,]*)?|[^,"][^,]*|))*') THEN
                list_slice(q, 1, len(q) - coalesce(list_position(list_transform(list_reverse(q), lambda x: x <> ''), true), len(q) + 1) + 1)
            ELSE NULL
        END AS f
    FROM tokens
),
records AS (
    SELECT line_id, line, f,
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
SELECT country, CASE WHEN min(price) = 0 AND NOT coalesce(bool_or(price = 0 AND CAST(price AS VARCHAR) NOT LIKE '-%'), false) THEN CAST('-0.0' AS DOUBLE) WHEN min(price) = 0 THEN 0.0 ELSE min(price) END AS min_price, max(price) + 0.0 AS max_price, avg(price) + 0.0 AS avg_price
FROM records
WHERE country <> '' AND price IS NOT NULL AND NOT isnan(price) AND price >= 0
GROUP BY country
