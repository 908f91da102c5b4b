"""Compact results stand for what the operators give."""

from hashlib import sha256

from shelfwise.llm import queries


def test_personal_data_is_counted_and_listed(spark, tmp_path):
    # Made-up addresses and numbers.
    rows = [(1, "a.b@c.org 10.0.0.1 and 10.0.0.2 x(at)mail(dot)org"), (2, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {row.doc_id: tuple(row)[1:] for row in queries.personal_data(spark, str(tmp_path)).collect()}
    usual = "email:0:9,ip:10:18,ip:23:31"
    assert found == {
        1: (1, 2, 0, 0, sha256(usual.encode()).hexdigest(), f"{usual},email:32:49"),
        2: (0, 0, 0, 0, sha256(b"").hexdigest(), ""),
    }
