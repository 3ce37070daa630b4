"""Tests for the corpus pipeline stages. All toxic text and credentials are synthetic."""

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from starmart.llm.tasks import store
from tests.llm.corpora import make_edge_case_rows, create_documents_df, generate_text
from tests.llm.packed import assert_valid_packing
from tests.support import to_multiset

LONG_TEXT = generate_text(3000, seed=100)
CLEAN_ROWS = [(n, generate_text(60, seed=n)) for n in range(10, 40)]
DIRTY_ROWS = [
    (
        1,
        f"{generate_text(20, seed=101)} you stupid idiot {generate_text(20, seed=102)}",
    ),
    (2, generate_text(50, seed=103)),
    (3, generate_text(50, seed=103)),
    (4, LONG_TEXT),
    (5, f"{LONG_TEXT.replace('an', 'AN')}\n"),
    (6, f"{generate_text(30, seed=104)}\ndb_password = 'Zq7!mK2#vX9p'"),
]


def write_corpus(spark, output_dir, rows) -> str:
    create_documents_df(spark, rows).write.parquet(
        str(output_dir / "documents.parquet")
    )
    labels_df = spark.createDataFrame([(None, 1), (10, None)], "doc_id long, toxic int")
    labels_df.coalesce(1).write.parquet(str(output_dir / "labels.parquet"))
    return str(output_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path, byte_bpe):
    input_dir = write_corpus(spark, tmp_path, DIRTY_ROWS + CLEAN_ROWS)
    docs_df = spark.read.parquet(f"{input_dir}/documents.parquet")
    expected_dtypes = docs_df.dtypes
    expected = dict(DIRTY_ROWS + CLEAN_ROWS)
    *cleaning_stages, (_, pack) = corpus_pipeline.STAGES

    for (_, stage), dropped_id in zip(cleaning_stages, (1, 2, 5, None), strict=True):
        if dropped_id:
            del expected[dropped_id]
        else:
            expected[6] = expected[6].replace("Zq7!mK2#vX9p", "[REDACTED]")
        docs_df = store(stage(spark, docs_df, input_dir), "stage")
        assert docs_df.dtypes == expected_dtypes
        assert to_multiset(docs_df.select("doc_id", "text")) == to_multiset(
            expected.items()
        )

    packed_rows = pack(spark, docs_df, input_dir).collect()
    assert_valid_packing(packed_rows, expected.items(), Tokenizer.from_file(byte_bpe))


@pytest.mark.parametrize(
    "rows, packed_ids",
    [
        (make_edge_case_rows(), [None, -9, 2, 4, 6, 7, 8, 8, 10, 11, 129, 2**62]),
        ([], []),
    ],
    ids=["awkward", "empty"],
)
def test_pipeline_packs_one_document_per_duplicate_group(
    spark, tmp_path, rows, packed_ids
):
    packed_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, rows))
    assert to_multiset(packed_df.where("start = 0").select("doc_id")) == to_multiset(
        zip(packed_ids)
    )
