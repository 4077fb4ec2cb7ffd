import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.compare import assert_rows_equal
from tests.interruption import stopped_while_saving
from tests.llm.samples import make_near_duplicate, generate_text
from wardline.llm.corpus import read_table
from wardline.llm.queries import PACKING_TOKENIZER
from wardline.llm.shuffles import store

pytestmark = pytest.mark.usefixtures("tokenizer_dir")

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
).append(pa.field("row_key", pa.string()))


def write_corpus(data_dir, rows, benchmark_text):
    records = [
        {"doc_id": doc_id, "text": text, "n_chars": text and len(text) or 0}
        for doc_id, text in rows
    ]
    pq.write_table(
        pa.Table.from_pylist(records, DOCUMENT_SCHEMA), data_dir / "documents.parquet"
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [benchmark_text]}),
        data_dir / "benchmark.parquet",
    )
    return str(data_dir)


def test_each_stage_transforms_previous_stage_output(spark, tmp_path, library_ids):
    benchmark_text = generate_text(12, "item")
    clean = [(i, generate_text(80, i)) for i in range(6)] + [
        (None, generate_text(3_000, "long"))
    ]
    duplicates = [(10, generate_text(80, 0).replace(" ", "  ")), clean[1]]
    contaminated = (11, f"{generate_text(80, 11)} {benchmark_text}")
    # The password is a dummy value.
    with_secret, redacted = (
        (12, f"{generate_text(80, 12)} password={value}")
        for value in ("k9Tzq2Lm4x", "[SECRET]")
    )
    rows = [(doc_id, f"{text}\nAll rights reserved.") for doc_id, text in clean]
    data_dir = write_corpus(
        tmp_path,
        [
            *rows,
            *duplicates,
            contaminated,
            with_secret,
            (13, None),
            (14, ""),
            (15, "spam " * 99),
        ],
        benchmark_text,
    )

    remaining_by_stage = [
        [*duplicates, contaminated, with_secret],
        [contaminated, with_secret],
        [with_secret],
        [redacted],
    ]
    stage_df = input_df = read_table(spark, data_dir, "documents")
    for (_, stage), remaining in zip(corpus_pipeline.STAGES, remaining_by_stage):
        stage_df = store(stage(spark, stage_df, data_dir))
        assert stage_df.dtypes == input_df.dtypes
        assert_rows_equal(
            stage_df.select("doc_id", "text", "n_chars"),
            [(i, text, len(text)) for i, text in clean + remaining],
        )
    lengths_df = (
        corpus_pipeline.STAGES[-1][1](spark, stage_df, data_dir)
        .groupBy("doc_id")
        .sum("length")
    )
    assert_rows_equal(
        lengths_df,
        [
            (i, len(library_ids(PACKING_TOKENIZER, text)) + 1)
            for i, text in [*clean, redacted]
        ],
    )


def test_interrupted_run_resumes_and_writes_padded_sequences(
    spark, tmp_path, monkeypatch, library_ids
):
    original = "\n".join(
        generate_text(30, f"line {line_number}") for line_number in range(12)
    )
    unique_rows = [(0, original), *((i, generate_text(60, i)) for i in range(6, 106))]
    data_dir = write_corpus(
        tmp_path,
        unique_rows + [(i, make_near_duplicate(original, 1, i)) for i in range(1, 6)],
        "an item",
    )
    stage_names = list(dict(corpus_pipeline.STAGES))
    output_dir = str(tmp_path / "out")
    started_stages = []

    def spy_on_stage(name, stage):
        return name, lambda *args: started_stages.append(name) or stage(*args)

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [spy_on_stage(*stage) for stage in corpus_pipeline.STAGES],
    )
    with stopped_while_saving("secret_scans"):
        corpus_pipeline.run(spark, data_dir, output_dir=output_dir)
    for _ in range(2):
        segments_df = corpus_pipeline.run(spark, data_dir, output_dir=output_dir)
    assert started_stages == stage_names[:4] + stage_names[3:]

    doc_order = [
        row.doc_id
        for row in segments_df.filter("start = 0")
        .orderBy("sequence_id", "offset")
        .collect()
    ]
    assert sorted(doc_order) == list(dict(unique_rows))
    tokens = [
        token
        for i in doc_order
        for token in [*library_ids(PACKING_TOKENIZER, dict(unique_rows)[i]), 1]
    ]
    saved_bytes = b"".join(
        pq.read_table(f"{output_dir}/sequences")
        .sort_by("sequence_id")["ids"]
        .to_pylist()
    )
    assert memoryview(saved_bytes).cast("I").tolist() == tokens + [0] * (
        -len(tokens) % 2048
    )

    write_corpus(tmp_path, unique_rows[:3], "an item")
    with stopped_while_saving("near_duplicates"):
        corpus_pipeline.run(spark, data_dir, output_dir=output_dir)
    assert started_stages[6:] == stage_names[:2]


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    segments_df = corpus_pipeline.run(spark, write_corpus(tmp_path, [], "an item"))
    assert "sequence_id" in segments_df.columns and segments_df.count() == 0
