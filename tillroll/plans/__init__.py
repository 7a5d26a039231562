"""Complete queries: DataFrame-level summaries, folder jobs and table queries."""
