"""End-to-end tests for the corpus pipeline. All texts, including corrupted ones, are synthetic."""

from hashlib import sha256

import corpus_pipeline
from lendlake.operators.lineage import materialize
from tests.llm.corpora import documents, collect_doc_ids, random_words, text
from tests.support import make_df, rows

QUESTION = random_words(900, 20)


def write_corpus(spark, data_dir, records, labels, items) -> str:
    documents(spark, records).write.parquet(f"{data_dir}/documents.parquet")
    make_df(spark, "doc_id long, quality int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    make_df(spark, "item_id long, text string", items).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_drops_expected_rows_and_preserves_schema(spark, tmp_path):
    clean = [(n, text(random_words(n, 120))) for n in range(60)]
    corrupted = [
        (n, text(f"{word.upper()}!!" for word in random_words(n, 120)))
        for n in range(60, 100)
    ]
    blank = [(n, None if n % 2 else "") for n in range(100, 110)]
    edge_cases = [
        (200, clean[0][1].replace(" ", "\n")),
        (201, text(random_words(1, 118))),
        (202, text(random_words(202, 60), QUESTION, random_words(203, 60))),
        (203, text(random_words(204, 30_000))),
        clean[2],
        (None, text(random_words(205, 120))),
    ]
    labels = [(n, int(not 60 <= n < 100)) for n in range(110)]
    records = clean + corrupted + blank + edge_cases
    data_dir = write_corpus(spark, tmp_path, records, labels, [(1, text(QUESTION))])

    input_df = source_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    expected_drops = [set(range(60, 100)), {None, 200, *range(101, 110)}, {201}, {202}]
    for (_, stage), dropped_ids in zip(corpus_pipeline.STAGES, expected_drops):
        output_df = materialize(stage(spark, input_df, data_dir))
        assert output_df.dtypes == source_df.dtypes
        assert (
            set(collect_doc_ids(input_df)) - set(collect_doc_ids(output_df))
            == dropped_ids
        )
        assert output_df.exceptAll(input_df).isEmpty()
        input_df = output_df

    encoded_df = corpus_pipeline.run(spark, data_dir)
    expected_docs = [*clean, (100, ""), edge_cases[3]]
    digests = [
        (doc_id, sha256(content.encode()).hexdigest())
        for doc_id, content in expected_docs
    ]
    assert rows(encoded_df.select("doc_id", "decoded_sha256")) == digests


def test_handles_empty_input(spark, tmp_path):
    assert (
        rows(corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [], [])))
        == []
    )
