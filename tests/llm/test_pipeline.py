import corpus_pipeline
from starloom.llm.pieces import Codec
from starloom.llm.tables import SCHEMAS
from starloom.plans.lineage import stash
from starloom.sources.tables import table_path
from tests.llm import corpus
from tests.support.compare import collect_rows


def test_each_stage_transforms_edge_case_rows(spark):
    passage = corpus.generate_text("passage", 60)
    clean_rows = [
        (10 + n, corpus.generate_text(n, 80), "en", "hot" if n >= 6 else "ab"[n % 2])
        for n in range(60)
    ]
    clean_rows += [
        (None, corpus.generate_text("no id", 80), None, None),
        (70, corpus.generate_text("long", 50_000), None, None),
    ]
    overlapping_rows = [
        (100 + n, f"{corpus.generate_text(100 + n, 90)}\n{passage}", "en", "a")
        for n in (1, 2)
    ]
    overlapping_rows += [(103, passage, "en", "a")]
    duplicate_rows = [
        clean_rows[0],
        (200, clean_rows[1][1].upper(), "en", "b"),
        (None, *clean_rows[2][1:]),
    ]
    docs, stage_outputs = (
        corpus.make_documents_df(
            spark,
            [
                *enumerate(corpus.EDGE_CASE_TEXTS),
                *clean_rows,
                *overlapping_rows,
                *duplicate_rows,
            ],
        ),
        [],
    )
    for _, stage in corpus_pipeline.STAGES:
        assert (
            docs.schema.simpleString()
            == corpus.make_documents_df(spark, []).schema.simpleString()
        )
        docs = stash(
            stage(
                spark,
                corpus.with_extra_columns(docs, "kept", "row_hash", "position"),
                "unused",
            )
        )
        stage_outputs.append({row["doc_id"]: row for row in collect_rows(docs)})
        assert len(stage_outputs) == 1 or docs.count() == len(stage_outputs[-1])

    filtered, deduplicated, trimmed, mixed, encoded = stage_outputs
    assert filtered.keys() == {
        row[0] for row in clean_rows + overlapping_rows + duplicate_rows
    }
    assert (
        deduplicated.keys() == filtered.keys() - {200}
        and deduplicated[None]["text"] == clean_rows[-2][1]
    )
    unique_text = corpus.generate_text(102, 90) + "\n"
    assert trimmed.pop(102) == deduplicated[102] | dict(
        text=unique_text, n_chars=len(unique_text)
    )
    assert trimmed == {
        doc_id: row for doc_id, row in deduplicated.items() if doc_id not in (102, 103)
    }
    # The "hot" source has 54 documents against a mean of 16, so its weight is tempered to 29; the others total 10.
    assert (
        abs(
            sum(row["source"] == "hot" for row in mixed.values()) - 29 / 39 * len(mixed)
        )
        < 1
    )
    assert {
        doc_id for doc_id, row in trimmed.items() if row["source"] != "hot"
    } <= mixed.keys()
    processor = Codec().model.processor
    decoded = {
        doc_id: processor.decode(row["token_ids"]) for doc_id, row in encoded.items()
    }
    assert decoded == {doc_id: row["text"] for doc_id, row in mixed.items()}


def test_empty_table_passes_through_all_stages(spark, tmp_path):
    spark.createDataFrame([], SCHEMAS["documents"]).write.parquet(
        table_path(str(tmp_path), "documents")
    )
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert "token_ids" in result.columns and result.collect() == []
