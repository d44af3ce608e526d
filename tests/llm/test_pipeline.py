import random

import corpus_pipeline
from tests.llm.support import documents, edge_case_rows, random_sentence
from tests.support import bag, create_df
from tillhouse.session import stage


def write_tables(spark, folder, rows, labels) -> str:
    docs_df = documents(spark, rows).selectExpr("*", "bigint(length(text)) AS n_chars")
    docs_df.write.parquet(f"{folder}/documents.parquet")
    create_df(spark, "doc_id bigint, toxic int", labels).write.parquet(
        f"{folder}/labels.parquet"
    )
    return str(folder)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    rng = random.Random(16)
    # The toxic text, navigation menu and duplicates are synthetic test data.
    toxic_texts = {
        n: f"{random_sentence(rng, 60)} You stupid, worthless idiot."
        for n in range(0, 200, 5)
    }
    texts = (
        {n: random_sentence(rng, 60) for n in range(200)}
        | toxic_texts
        | {300: random_sentence(rng, 9000)}
    )
    texts |= {301: f"{random_sentence(rng, 60)} Y0u 5tup1d, w0rthle55 1d10t."}
    texts |= {
        302: texts[1].replace(" ", " | "),
        303: f"Home | Shop\n{texts[2]}",
        304: f"{texts[300]} More.",
    }
    edge_cases = edge_case_rows(long_words=20_000)
    folder = write_tables(
        spark,
        tmp_path,
        [*texts.items(), *edge_cases],
        [(n, int(n in toxic_texts)) for n in range(200)],
    )

    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    removed_by_stage = {}
    for name, transform in corpus_pipeline.STAGES[:-1]:
        output_df = stage(transform(spark, docs_df, folder))
        assert output_df.dtypes == docs_df.dtypes
        removed_by_stage[name], docs_df = (
            bag(docs_df.select("doc_id")) - bag(output_df.select("doc_id")),
            output_df,
        )
    assert {
        name: {doc_id for (doc_id,) in ids} for name, ids in removed_by_stage.items()
    } == {
        "toxicity": {*toxic_texts, 301},
        "quality_rules": {
            302,
            *(doc_id for doc_id, text in edge_cases if len((text or "").split()) < 20),
        },
        "exact_dedup": {2, 950, None},
        "simhash_near_dedup": {304},
    }
    assert docs_df.filter("doc_id = 303").select("text", "n_chars").collect() == [
        (texts[2], len(texts[2]))
    ]
    pieces_df = corpus_pipeline.run(spark, folder)
    assert bag(pieces_df.filter("start = 0").select("doc_id")) == bag(
        docs_df.select("doc_id")
    )


def test_empty_input_produces_empty_output(spark, tmp_path):
    pieces_df = corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], []))
    assert pieces_df.isEmpty() and "sequence_id" in pieces_df.columns
