"""Test the pipeline end to end on a small corpus with one synthetic case for each stage."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from rollbook.llm.packing import tokenizer_file
from tests.llm.prose import generate_text

SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
    },
    "labels": {"doc_id": "int64", "quality": "int32"},
    "benchmark": {"item_id": "int64", "text": "string"},
}


def write_corpus(corpus_dir, **tables) -> str:
    for name, fields in SCHEMAS.items():
        rows = [dict(zip(fields, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(fields)),
            corpus_dir / f"{name}.parquet",
        )
    return str(corpus_dir)


def test_pipeline_applies_all_stages_and_keeps_clean_documents(spark, chance, tmp_path):
    clean = [generate_text(chance, chance.randint(8, 30)) for _ in range(80)]
    low_quality = [generate_text(chance, 9).replace(" ", "$$$ ") for _ in range(30)]
    benchmark_text = generate_text(chance, 4)
    # The credential is a dummy value for this test.
    secret_template = generate_text(chance, 30) + " My token = {} is here."
    texts = [
        *clean,
        *low_quality,
        clean[0],
        clean[1] + " More.",
        generate_text(chance, 20) + benchmark_text,
    ]
    texts += [None, "", secret_template.format("madeupvalue")]
    corpus_dir = write_corpus(
        tmp_path,
        documents=[(n, text, None, f"src{n % 3}") for n, text in enumerate(texts)],
        labels=[(n, int(n < 80)) for n in range(20, 100)],
        benchmark=[(0, benchmark_text)],
    )

    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    expected = dict(enumerate(clean)) | {
        len(texts) - 1: secret_template.format("[SECRET]")
    }
    result = corpus_pipeline.run(spark, corpus_dir).collect()
    assert {row.doc_id: np.frombuffer(row.ids, "<u4").tolist() for row in result} == {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        for doc_id, text in expected.items()
    }


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_empty_input(spark, tmp_path, name):
    corpus_dir = write_corpus(tmp_path)
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, corpus_dir)
    assert result.count() == 0
    assert result.dtypes == docs.dtypes or name == "packing"
