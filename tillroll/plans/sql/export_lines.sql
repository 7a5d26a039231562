-- The text of every export line.
-- DuckDB SQL over the tables registered as views under their own names.
SELECT line FROM retail_lines
