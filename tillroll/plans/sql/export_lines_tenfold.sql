-- The text of every export line, ten times.
-- DuckDB SQL over the tables registered as views under their own names.
SELECT line FROM (SELECT line, unnest(range(10)) AS copy FROM retail_lines)
