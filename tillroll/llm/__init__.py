"""Training-data preparation on Spark: deduplication, secret scans, archive
audits, sharding, source mixing, token counts, language identification,
benchmark decontamination and toxicity scoring.

Each module holds one operator that takes and returns DataFrames.
``tillroll.llm.queries`` applies them to a folder of Parquet tables.
"""
