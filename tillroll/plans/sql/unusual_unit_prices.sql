-- Sale lines priced more than ten times above or below their product's median price.
-- DuckDB SQL over the view sale_lines, whose own SQL is in sale_lines.sql.
WITH usual AS (
    SELECT stock_code, quantile_disc(unit_price, 0.5) AS usual_price FROM sale_lines GROUP BY stock_code
)
SELECT line_id, stock_code, unit_price, usual_price
FROM sale_lines JOIN usual USING (stock_code)
WHERE unit_price > 10 * usual_price OR 10 * unit_price < usual_price
