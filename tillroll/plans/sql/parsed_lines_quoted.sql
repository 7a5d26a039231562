-- Every export line split as quoted CSV into eight fields and a field count.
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
