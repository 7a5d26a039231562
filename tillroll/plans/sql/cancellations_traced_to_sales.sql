-- For every cancelled line, the latest earlier sale that it can reverse.
-- DuckDB SQL over the view sale_lines, whose own SQL is in sale_lines.sql.
SELECT c.line_id, c.customer_id, c.stock_code, s.line_id AS sale_line_id,
    CAST(date_diff('day', CAST(s.invoiced_at AS DATE), CAST(c.invoiced_at AS DATE)) AS INTEGER) AS days_after_sale
FROM sale_lines c
LEFT JOIN sale_lines s ON NOT s.cancelled AND s.customer_id = c.customer_id AND s.stock_code = c.stock_code
    AND s.invoiced_at < c.invoiced_at AND s.quantity > 0 AND s.quantity >= abs(c.quantity)
WHERE c.cancelled
QUALIFY row_number() OVER (PARTITION BY c.line_id ORDER BY s.invoiced_at DESC NULLS LAST, s.line_id DESC) = 1
