"""Near-duplicates where ids or texts repeat."""

from __future__ import annotations

from pathlib import Path
from urllib.parse import urlparse

from tillroll.llm import near_duplicates as near
from tillroll.llm.shared import Scratch

STORY = " ".join(f"word{i}" for i in range(60))


def test_rows_that_share_an_id_go_only_with_their_text(spark):
    other = " ".join(f"other{i}" for i in range(60))
    rows = [(1, STORY, "a"), (1, other, "b"), (1, other, "b"), (2, STORY + " end", "c"), (3, "alone here", "d"), (None, STORY, "e"), (None, STORY, "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, repeated_id string")
    kept = near.without_near_duplicates(spark, docs)
    assert kept.columns == docs.columns
    # Of the two copies of the story, the one whose id is not repeated stays.
    assert sorted(r.repeated_id for r in kept.collect()) == ["b", "c", "d", "e", "e"]
    assert near.without_near_duplicates(spark, docs.limit(0)).count() == 0


def test_equal_texts_send_one_set_of_keys(spark, monkeypatch):
    sent = []

    def counted(scratch: Scratch, sketches):
        sent.append(sketches.count())
        return edges(scratch, sketches)

    edges = near.candidate_edges
    monkeypatch.setattr(near, "candidate_edges", counted)
    docs = spark.createDataFrame([(i, STORY if i % 3 else f"{STORY} {i % 2}") for i in range(300)], "doc_id long, text string")
    groups = near.near_duplicates(spark, docs).collect()
    assert sent == [3]
    assert {r.component_id for r in groups} == {0} and len(groups) == 300


def test_join_keys_leave_the_disk_before_texts_are_compared(spark, monkeypatch):
    tables = []

    def listed(scratch: Scratch, *rest):
        folders = Path(urlparse(scratch.folder).path).iterdir()
        tables.extend(spark.read.parquet(str(folder)).columns for folder in folders)
        return split(scratch, *rest)

    split = near.split_clusters
    monkeypatch.setattr(near, "split_clusters", listed)
    docs = spark.createDataFrame([(i, f"{STORY} {i % 3}") for i in range(30)], "doc_id long, text string")
    assert {r.component_id for r in near.near_duplicates(spark, docs).collect()} == {0}
    assert ["doc_id", "n_shingles", "set_key"] in tables
    assert not [columns for columns in tables if "keys" in columns]
