import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tallyhouse.llm.pieces import read_tokenizer
from tallyhouse.storage import materialize
from tests.llm.corpus import documents, generate_text, table


def write_tables(spark, folder, rows, high_quality_ids, items):
    docs_df = table(spark, rows, doc_id=pa.int64(), text=pa.string(), lang=pa.string())
    docs_df.write.parquet(str(folder / "documents.parquet"))
    labels = [{"doc_id": doc_id, "quality": 1} for doc_id in high_quality_ids]
    labels_schema = pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    )
    pq.write_table(
        pa.Table.from_pylist(labels, labels_schema), folder / "labels.parquet"
    )
    item_ids = pa.array(range(len(items)), pa.int64())
    benchmark = {"item_id": item_ids, "text": pa.array(items, pa.string())}
    pq.write_table(pa.table(benchmark), folder / "benchmark.parquet")


def test_each_stage_drops_expected_documents(spark, tmp_path):
    # Synthetic corpus: clean documents, followed by a few that each stage should drop.
    benchmark_item = generate_text(500, 30)
    texts = {doc_id: generate_text(doc_id, 300) for doc_id in range(30)} | {
        30: generate_text(30, 30_000)
    }
    texts |= {
        100: generate_text(100, 3000).upper(),
        101: None,
        102: "",
        200: "12 345 6789 " * 9,
    }
    texts |= {
        300: texts[1],
        301: texts[2] + " ta",
        400: f"{generate_text(400, 300)} {benchmark_item}",
    }
    rows = [
        (doc_id, text, "xx" if doc_id % 5 else None) for doc_id, text in texts.items()
    ]
    rows += [rows[3], (None, generate_text(600, 300), "xx")]
    write_tables(
        spark, tmp_path, rows, [*range(10, 31), 200, None], [benchmark_item, None]
    )

    docs_df = spark.read.parquet(str(tmp_path / "documents.parquet"))
    columns = docs_df.columns
    input_ids = {None, *texts}
    dropped_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        assert docs_df.columns == columns
        output_ids = {row.doc_id for row in docs_df.collect()}
        dropped_by_stage.append(input_ids - output_ids)
        input_ids = output_ids
    assert dropped_by_stage == [{None, 100, 101, 102}, {200}, {300, 301}, {400}]

    encoded_rows = (
        corpus_pipeline.encode(spark, docs_df, str(tmp_path))
        .orderBy("doc_id")
        .collect()
    )
    tokenizer = Tokenizer.from_str(read_tokenizer())
    assert [tokenizer.decode(row.ids) for row in encoded_rows] == [
        texts[doc_id] for doc_id in range(31)
    ]


@pytest.fixture(scope="module")
def two_languages(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("languages")
    rows = [
        (1, generate_text(1, 300), "xx"),
        (2, generate_text(2, 300, ("жа", "бу", "ди")), "yy"),
    ]
    write_tables(spark, folder, rows, [1, 2], [generate_text(500, 30)])
    return str(folder), [row[:2] for row in rows]


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        ("quality_classifier", [1, 1, 2]),
        ("language_id", [1, 1, 2]),
        ("ngram_jaccard_join", [1, 2, 3, 4, 5]),
        ("benchmark_decontamination", [1, 1, 2, 3, 4, 5]),
        ("bpe_encoding", [None, 1, 1, 2, 3, 4, 5]),
    ],
)
def test_each_stage_handles_null_empty_and_duplicate_rows(
    spark, two_languages, stage, kept
):
    folder, rows = two_languages
    docs_df = documents(
        spark, [*rows, rows[0], (3, None), (4, ""), (5, " \n"), (None, rows[1][1])]
    )
    result_df = dict(corpus_pipeline.STAGES)[stage](spark, docs_df, folder)
    assert [row.doc_id for row in result_df.sort("doc_id").collect()] == kept


def test_run_filters_by_language_and_preserves_session_config(spark, two_languages):
    original_max_bytes = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    result_df = corpus_pipeline.run(spark, two_languages[0], languages=["yy"])
    assert [row.doc_id for row in result_df.collect()] == [2]
    assert (
        spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
        == original_max_bytes
    )


def test_empty_tables_return_empty_result(spark, tmp_path):
    write_tables(spark, tmp_path, [], [], [])
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.columns == [
        "doc_id",
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
        "ids",
    ]
    assert result_df.count() == 0
