"""End-to-end tests that the corpus pipeline applies every stage and retains clean documents."""

import corpus_pipeline
from blotter.llm import bpe
from tests.llm import corpus


def run(spark, input_dir, rows, labels, benchmark_items):
    docs = corpus.with_clashing_columns(corpus.make_documents(spark, rows))
    docs.write.parquet(f"{input_dir}/documents.parquet")
    labels_df = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    labels_df.write.parquet(f"{input_dir}/labels.parquet")
    benchmark_df = spark.createDataFrame(benchmark_items, "item_id long, text string")
    benchmark_df.write.parquet(f"{input_dir}/benchmark.parquet")
    result = corpus_pipeline.run(spark, str(input_dir))
    assert result.columns == [*docs.columns, "token_ids", "n_tokens", "round_trips"]
    return bpe.decode(result, bpe.Vocabulary.load()).collect()


def test_removes_injected_defects_and_keeps_clean_documents(spark, tmp_path):
    # The insult and the password are made up for the test.
    suffixes = ["", " ### |" * 40, " you utter grobnik", ""]
    rows = [(n, corpus.random_text(n, 100) + suffixes[n % 4]) for n in range(240)]
    labels = [(n, int(n % 4 != 1), int(n % 4 == 2)) for n in range(200)]
    benchmark_text = corpus.random_text(500, 25)
    rows += [
        (300, corpus.random_text(0, 100)),
        (301, corpus.replace_words(corpus.random_text(4, 100), 50)),
        (302, f"{corpus.random_text(302, 80)} {benchmark_text}"),
        (303, f"{corpus.random_text(303, 80)} password=madeup123"),
        *corpus.edge_case_rows()[:-1],
    ]
    result = run(spark, tmp_path, rows, labels, [(1, benchmark_text)])

    expected = {(n, text) for n, text in rows[:240] if not suffixes[n % 4]}
    expected |= {
        (303, f"{corpus.random_text(303, 80)} [REDACTED]"),
        *corpus.edge_case_rows()[:-1],
    }
    assert {(row.doc_id, row.text) for row in result} == expected and len(
        result
    ) == len(expected)
    assert corpus.preserves_clashing_columns(result)
    for row in result:
        assert row.round_trips and row.decoded.decode() == (row.text or "")
        assert (row.n_chars, row.n_tokens) == (len(row.text or ""), len(row.token_ids))


def test_empty_input_returns_empty_corpus(spark, tmp_path):
    assert run(spark, tmp_path, [], [], []) == []
