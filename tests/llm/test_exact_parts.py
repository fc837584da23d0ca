"""Work of exact duplicate search is spread by both what is known and what is new."""

from pyspark.sql import functions as F

from lendspark.llm import exact


def test_a_nearly_empty_history_leaves_several_parts(spark, monkeypatch):
    used, look_up = [], exact.look_up
    monkeypatch.setattr(exact, "PART_DIGESTS", 50)
    monkeypatch.setattr(exact, "look_up", lambda index, new, parts: used.append(parts) or look_up(index, new, parts))
    docs = spark.createDataFrame([(i, f"made-up text {i % 300}") for i in range(400)], "doc_id long, text string")
    rows = exact.duplicates(docs, F.col("id") < 1).collect()
    assert used == [7] and len(rows) == 400
    assert {r.id for r in rows if r.kept} == set(range(100, 400))
