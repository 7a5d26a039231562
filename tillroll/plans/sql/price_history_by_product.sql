-- Every product's price as dated periods.
-- DuckDB SQL over the view sale_lines, whose own SQL is in sale_lines.sql.
WITH lines AS (
    SELECT stock_code, CAST(invoiced_at AS DATE) AS day, unit_price, count(*) AS n
    FROM sale_lines WHERE NOT cancelled AND quantity > 0 GROUP BY ALL
),
days AS (
    SELECT stock_code, day, unit_price FROM lines
    QUALIFY row_number() OVER (PARTITION BY stock_code, day ORDER BY n DESC, unit_price) = 1
),
flagged AS (
    SELECT *, CASE WHEN unit_price = lag(unit_price) OVER w THEN 0 ELSE 1 END AS starts FROM days WINDOW w AS (PARTITION BY stock_code ORDER BY day)
),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY stock_code ORDER BY day) AS period FROM flagged),
periods AS (
    SELECT stock_code, period, min(unit_price) AS unit_price, min(day) AS valid_from, count(*) AS sale_days FROM numbered GROUP BY stock_code, period
)
SELECT stock_code, unit_price, valid_from,
    CAST(lead(valid_from) OVER (PARTITION BY stock_code ORDER BY period) - INTERVAL 1 DAY AS DATE) AS valid_to, sale_days
FROM periods
