"""The corpus stages on documents made up for the test."""

import random

from strideframe.llm.shared import written

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_copies_leave_nothing_behind(spark):
    """Of a text, its exact copy and a copy with one line changed, the original stays, and so does another text."""
    import corpus_pipeline

    rng = random.Random(9)
    words = ["river", "stone", "garden", "window", "letter", "music", "winter", "bread"]
    line = lambda: " ".join(rng.choice(words) for _ in range(12))
    first, other = [line() for _ in range(8)], [line() for _ in range(8)]
    near = [*first[:4], line(), *first[5:]]
    texts = ["\n".join(x) for x in (first, first, near, other)]
    docs = spark.createDataFrame([(k, t, "en", "made up", len(t)) for k, t in enumerate(texts)], SCHEMA)
    for stage in (corpus_pipeline.drop_repeated_lines, corpus_pipeline.keep_one_of_near_duplicates):
        docs = written(stage(spark, docs, ""), "stage")
    assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert {r["doc_id"]: r["text"] for r in docs.collect()} == {0: texts[0], 3: texts[3]}


def test_lines_are_cut_once_for_each_text(spark, docs, capsys):
    """The filter on what is left of a text must not make Spark cut its lines a second time."""
    import corpus_pipeline

    rows = docs.select("doc_id", "text", "lang", docs["lost"].alias("source"), docs["component"].alias("n_chars"))
    corpus_pipeline.drop_repeated_lines(spark, rows, "").explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
