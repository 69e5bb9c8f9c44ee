from collections import Counter

import corpus_pipeline
from tests.helpers import make_df
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tierbook.operators.staging import materialize

FOOTER = generate_text(900, 12)


def write_benchmark(spark, data_dir):
    make_df(
        spark, "item_id bigint, text string", [(1, generate_text(901, 30))]
    ).write.parquet(f"{data_dir}/benchmark.parquet")


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    write_benchmark(spark, tmp_path)
    rows = [
        (doc_id, f"{generate_text(doc_id, 100)}\n{FOOTER}", "en", "a")
        for doc_id in range(9)
    ]
    rows += [
        (10, generate_text(0, 100), "en", "a"),
        (11, generate_text(11, 100) + " " + generate_text(901, 30), "en", "a"),
    ]
    rows += [(12, generate_text(12, 100), None, None)] * 2 + [
        (None, generate_text(13, 120_000), "en", "a")
    ]
    rows += [(20 + i, text, "en", "a") for i, text in enumerate(EDGE_CASE_TEXTS)]
    docs = make_documents_df(spark, rows)
    stage_outputs = []
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, str(tmp_path)), name)
        stage_outputs.append(docs.collect())
    id_counts = [Counter(row.doc_id for row in output) for output in stage_outputs]

    assert id_counts[0] == id_counts[1] == Counter([*range(9), 10, 11, 12, 12, None])
    assert [row.doc_id for row in stage_outputs[1] if FOOTER in row.text] == [8]
    assert id_counts[2] == Counter([*range(9), 11, 12, None])
    assert id_counts[3] == Counter([*range(9), 12, None])
    assert id_counts[4][12] == 3 and id_counts[4][None] == 1


def test_empty_corpus_produces_empty_mix(spark, tmp_path):
    write_benchmark(spark, tmp_path)
    make_documents_df(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
