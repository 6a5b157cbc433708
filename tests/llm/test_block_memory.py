"""Large blocks of text reach Python a few at a time."""

from __future__ import annotations

from urbanpulse.llm import phrases


def test_few_blocks_at_a_time(spark, monkeypatch):
    marked = phrases._marked

    def watched(length):
        mark = marked(length)

        def run(batches):
            def few():
                for batch in batches:
                    assert len(batch) <= 4, f"{len(batch)} blocks at once"
                    yield batch
            return mark(few())
        return run

    monkeypatch.setattr(phrases, "_marked", watched)
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    # Each language has a block of its own.
    documents = spark.createDataFrame([(f"l{i}", "red fox " * 12) for i in range(40)], "lang string, text string")
    counts, totals = phrases.frequent_phrases(documents.coalesce(1))
    assert counts.where("phrase = 'red fox' and a = 12").count() == 40
    assert totals.where("n = 24").count() == 40
    assert spark.conf.get(name) == before
