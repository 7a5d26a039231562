-- Up to ten products for every customer that they never bought.
-- DuckDB SQL over the view sale_lines, whose own SQL is in sale_lines.sql.
WITH bought AS (SELECT DISTINCT invoice_no, stock_code, customer_id FROM sale_lines WHERE NOT cancelled AND quantity > 0),
items AS (SELECT DISTINCT invoice_no, stock_code FROM bought),
total AS (SELECT count(DISTINCT invoice_no) AS n FROM items),
baskets AS (SELECT stock_code, count(*) AS baskets FROM items GROUP BY stock_code),
pairs AS (
    SELECT a.stock_code AS because_of, b.stock_code AS stock_code, count(*) AS k
    FROM items a JOIN items b ON a.invoice_no = b.invoice_no AND a.stock_code <> b.stock_code GROUP BY ALL
),
owned AS (SELECT DISTINCT customer_id, stock_code FROM bought WHERE customer_id IS NOT NULL),
candidates AS (
    SELECT o.customer_id, p.stock_code, p.because_of, p.k / b.baskets AS confidence
    FROM owned o JOIN pairs p ON p.because_of = o.stock_code JOIN baskets b ON b.stock_code = o.stock_code, total
    WHERE 1000 * p.k >= total.n AND NOT EXISTS (FROM owned x WHERE x.customer_id = o.customer_id AND x.stock_code = p.stock_code)
),
best AS (
    SELECT * FROM candidates
    QUALIFY row_number() OVER (PARTITION BY customer_id, stock_code ORDER BY confidence DESC, because_of) = 1
)
SELECT customer_id, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY confidence DESC, stock_code) AS INTEGER) AS rank,
    stock_code, because_of, confidence
FROM best
QUALIFY rank <= 10
