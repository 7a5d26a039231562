-- Sales per invoice day and country over the different lines of the feed.
-- DuckDB SQL over the tables registered as views under their own names.
WITH tokens AS (
    SELECT line_id, line, list_transform(regexp_extract_all(line, '("(?:[^"]|"")*"(?:[^,"][^,]*)?|[^,"][^,]*|)(?:,|$)', 1), lambda t: CASE WHEN starts_with(t, '"') THEN replace(regexp_extract(t, '^"((?:[^"]|"")*)"', 1), '""', '"') || regexp_extract(t, '^"(?:[^"]|"")*"(.*)$', 1) ELSE t END) AS q
    FROM (SELECT min(feed_offset) AS line_id, line FROM retail_feed GROUP BY line)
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
texts AS (
    SELECT line_id, list_transform(f, lambda x: regexp_replace(x, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS t
    FROM split_lines
    WHERE coalesce(len(f), 0) >= 8 AND f[1] <> 'InvoiceNo'
),
typed AS (
    SELECT line_id, t,
        CASE WHEN regexp_full_match(t[4], '[+-]?[0-9]{1,9}') THEN CAST(t[4] AS INTEGER) END AS quantity,
        CASE WHEN regexp_full_match(t[5], '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}')
            THEN try_strptime(t[5], '%m/%d/%Y %H:%M') END AS invoiced_at,
        CASE
            WHEN NOT regexp_matches(t[6], '^[+-]?(NaN|Infinity|([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[fFdD]?|0[xX]([0-9a-fA-F]+[.]?|[0-9a-fA-F]*[.][0-9a-fA-F]+)[pP][+-]?[0-9]+[fFdD]?)$') THEN NULL
            WHEN regexp_matches(t[6], '^[+-]?NaN$') THEN CAST('NaN' AS DOUBLE)
            WHEN regexp_matches(t[6], '^-Infinity$') THEN CAST('-Infinity' AS DOUBLE)
            WHEN regexp_matches(t[6], '^[+]?Infinity$') THEN CAST('Infinity' AS DOUBLE)
            WHEN regexp_matches(t[6], '^[+-]?0[xX]') THEN
                (CASE WHEN starts_with(t[6], '-') THEN -1.0 ELSE 1.0 END)
                * CAST(TRY_CAST('0x' || regexp_extract(t[6], '0[xX]([0-9a-fA-F]*)', 1)
                                || regexp_extract(t[6], '[.]([0-9a-fA-F]*)', 1) AS UBIGINT) AS DOUBLE)
                * pow(2.0, TRY_CAST(regexp_extract(t[6], '[pP]([+-]?[0-9]+)', 1) AS INTEGER)
                           - 4 * length(regexp_extract(t[6], '[.]([0-9a-fA-F]*)', 1)))
            ELSE TRY_CAST(regexp_replace(t[6], '[fFdD]$', '') AS DOUBLE)
        END AS price
    FROM texts
),
sales AS (
    SELECT *, CAST(CAST(price AS VARCHAR) AS DECIMAL(12, 2)) AS unit_price
    FROM typed
    WHERE t[1] <> '' AND t[2] <> '' AND t[8] <> '' AND quantity IS NOT NULL AND invoiced_at IS NOT NULL
        AND price IS NOT NULL AND NOT isnan(price) AND price >= 0 AND price < 1e9
)
SELECT CAST(invoiced_at AS DATE) AS invoice_date, t[8] AS country, count(*) AS line_count,
    CAST(sum(quantity * CAST(unit_price AS DECIMAL(20, 2))) AS DECIMAL(38, 2)) AS net_sales
FROM sales
GROUP BY ALL
