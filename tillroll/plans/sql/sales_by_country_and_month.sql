-- Money, invoices and customers per country and month, with totals over each and both.
-- DuckDB SQL over the view sale_lines, whose own SQL is in sale_lines.sql.
SELECT country, strftime(invoiced_at, '%Y-%m') AS invoice_month,
    CAST(sum(amount) AS DECIMAL(38, 2)) AS net_sales,
    CAST(coalesce(sum(amount) FILTER (cancelled), 0) AS DECIMAL(38, 2)) AS cancelled_amount,
    count(DISTINCT invoice_no) AS invoice_count,
    count(DISTINCT customer_id) AS customer_count
FROM sale_lines
GROUP BY CUBE (country, strftime(invoiced_at, '%Y-%m'))
HAVING count(*) > 0
