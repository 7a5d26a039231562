-- Pairs of products that share at least one in a thousand invoices.
-- DuckDB SQL over the view sale_lines, whose own SQL is in sale_lines.sql.
WITH items AS (
    SELECT DISTINCT invoice_no, stock_code FROM sale_lines WHERE NOT cancelled AND quantity > 0
),
total AS (SELECT count(DISTINCT invoice_no) AS n FROM items),
products AS (SELECT stock_code, count(*) AS baskets FROM items GROUP BY stock_code),
pairs AS (
    SELECT a.stock_code AS stock_code_a, b.stock_code AS stock_code_b, count(*) AS k
    FROM items a JOIN items b ON a.invoice_no = b.invoice_no AND a.stock_code < b.stock_code
    GROUP BY a.stock_code, b.stock_code
)
SELECT stock_code_a, stock_code_b, k AS basket_count, k / n AS support,
    k / a.baskets AS confidence_a_to_b, k / b.baskets AS confidence_b_to_a,
    k * n / (a.baskets * b.baskets) AS lift
FROM pairs, total
JOIN products a ON a.stock_code = stock_code_a
JOIN products b ON b.stock_code = stock_code_b
WHERE 1000 * k >= n
