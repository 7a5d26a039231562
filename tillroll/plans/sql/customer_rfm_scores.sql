-- Recency, frequency and monetary value of every customer, each scored from 1 to 5.
-- DuckDB SQL over the view sale_lines, whose own SQL is in sale_lines.sql.
WITH buyers AS (
    SELECT customer_id,
        CAST(date_diff('day', max(CAST(invoiced_at AS DATE)) FILTER (NOT cancelled AND quantity > 0),
            (SELECT max(CAST(invoiced_at AS DATE)) FROM sale_lines)) AS INTEGER) AS recency_days,
        count(DISTINCT invoice_no) FILTER (NOT cancelled AND quantity > 0) AS frequency,
        CAST(sum(amount) AS DECIMAL(38, 2)) AS monetary
    FROM sale_lines
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
    HAVING count(*) FILTER (NOT cancelled AND quantity > 0) > 0
)
SELECT customer_id, recency_days, frequency, monetary,
    CAST(1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
    CAST(1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
    CAST(1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER () AS INTEGER) AS monetary_score
FROM buyers
