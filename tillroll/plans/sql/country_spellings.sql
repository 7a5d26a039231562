-- Every spelling of a country in the three sources, with the most frequent one as its standard name.
-- DuckDB SQL over the tables registered as views under their own names.
WITH tokens AS (
    SELECT line, list_transform(regexp_extract_all(line, '("(?:[^"]|"")*"(?:[^,"][^,]*)?|[^,"][^,]*|)(?:,|$)', 1), lambda t: CASE WHEN starts_with(t, '"') THEN replace(regexp_extract(t, '^"((?:[^"]|"")*)"', 1), '""', '"') || regexp_extract(t, '^"(?:[^"]|"")*"(.*)$', 1) ELSE t END) AS q
    FROM (SELECT line FROM retail_lines UNION ALL SELECT line FROM retail_feed)
),
split_lines AS (
    SELECT
        CASE
            WHEN NOT contains(line, '"') THEN CASE WHEN rtrim(line, ',') = '' THEN CAST([] AS VARCHAR[]) ELSE string_split(rtrim(line, ','), ',') END
            WHEN regexp_full_match(line, '(?:"(?:[^"]|"")*"(?:[^,"][^,]*)?|[^,"][^,]*|)(?:,(?:"(?:[^"]|"")*"(?:[^,"][^,]*)?|[^,"][^,]*|))*') THEN
                list_slice(q, 1, len(q) - coalesce(list_position(list_transform(list_reverse(q), lambda x: x <> ''), true), len(q) + 1) + 1)
            ELSE NULL
        END AS f
    FROM tokens
),
countries AS (
    SELECT regexp_replace(f[8], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS spelling
    FROM split_lines
    WHERE coalesce(len(f), 0) >= 8 AND f[1] <> 'InvoiceNo'
    UNION ALL
    SELECT regexp_replace(country, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
    FROM retail_records
    WHERE invoice_no IS DISTINCT FROM 'InvoiceNo'
),
spellings AS (
    SELECT spelling, regexp_replace(spelling, '^[\x00-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x00-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS clean, CAST(count(*) AS BIGINT) AS n
    FROM countries GROUP BY spelling
),
names AS (SELECT clean, sum(n) AS n FROM spellings GROUP BY clean),
standard AS (
    SELECT clean, first_value(clean) OVER (PARTITION BY lower(clean) ORDER BY n DESC, clean) AS standard_name FROM names
)
SELECT spelling, standard_name, n AS transaction_count
FROM spellings JOIN standard USING (clean)
WHERE clean <> ''
