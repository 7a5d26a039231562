-- Per country of the quoted-CSV split, records whose plain-split country differs.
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
both_splits AS (
    SELECT s.line_id,
        CASE WHEN coalesce(len(s.f), 0) >= 8 AND s.f[1] <> 'InvoiceNo' THEN nullif(regexp_replace(s.f[8], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') END AS country,
        CASE WHEN len(p.f) >= 8 AND p.f[1] <> 'InvoiceNo' THEN nullif(regexp_replace(p.f[8], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') END AS plain_country
    FROM split_lines s
    JOIN (SELECT line_id, CASE WHEN rtrim(line, ',') = '' THEN CAST([] AS VARCHAR[]) ELSE string_split(rtrim(line, ','), ',') END AS f FROM retail_lines) p USING (line_id)
)
SELECT country,
    CAST(count(*) AS BIGINT) AS line_count,
    CAST(count(*) FILTER (WHERE plain_country IS DISTINCT FROM country) AS BIGINT) AS shifted_count
FROM both_splits
WHERE country IS NOT NULL
GROUP BY country
