"""Connected components: every node gets the smallest one it can reach."""

from __future__ import annotations

from logis.llm import components


def test_few_links_run_in_few_tasks(spark, monkeypatch):
    tasks, large_star = [], components._large_star

    def counted(links):
        tasks.append(links.rdd.getNumPartitions())
        return large_star(links)

    monkeypatch.setattr(components, "_large_star", counted)
    merged = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merged, "false")
    try:
        links = spark.createDataFrame([(i, i + 2) for i in range(6)] + [(20, 21), (21, 20), (None, 3)], "a long, b long")
        got = {tuple(r) for r in components.connected_components(links).collect()}
    finally:
        spark.conf.unset(merged)
    assert got == {(i, i % 2) for i in range(8)} | {(20, 20), (21, 20)}
    assert set(tasks) == {1}
