-- Customers of each first-purchase month who bought again in later months.
-- DuckDB SQL over the view sale_lines, whose own SQL is in sale_lines.sql.
WITH active AS (
    SELECT DISTINCT customer_id, date_trunc('month', invoiced_at) AS month
    FROM sale_lines
    WHERE customer_id IS NOT NULL AND NOT cancelled AND quantity > 0
),
cohorts AS (SELECT customer_id, min(month) AS first_month FROM active GROUP BY customer_id),
sizes AS (SELECT first_month, count(*) AS cohort_size FROM cohorts GROUP BY first_month)
SELECT strftime(first_month, '%Y-%m') AS cohort_month,
    CAST(date_diff('month', first_month, month) AS INTEGER) AS months_since,
    cohort_size,
    count(*) AS active_customers,
    count(*) / cohort_size AS retention
FROM active JOIN cohorts USING (customer_id) JOIN sizes USING (first_month)
GROUP BY first_month, month, cohort_size
