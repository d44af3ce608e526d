"""Tests for toxicity scoring. The insults and their obfuscated forms are synthetic test data."""

import random
import shutil
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.support import documents, edge_case_rows, random_sentence
from tests.support import Sql, bag, create_df
from tillhouse.llm.deobfuscation import count_ngrams
from tillhouse.llm.queries import toxicity_scores
from tillhouse.llm.toxicity import drop_toxic, fit_toxicity, toxicity_score

LABELS_SCHEMA = "doc_id bigint, toxic int"
INSULTS = ["idiot", "loser", "stupid", "worthless"]
OBFUSCATION_CASES = {
    "1d10t": "idiot",
    "1o5er!": "loser!",
    "$TUP!D": "stupid",
    "w0rthle$$": "worthless",
    "stuuuupiiid": "stupid",
    "worthlessssss": "worthless",
    "l o s e r": "loser",
    "i.d.i.o.t": "idiot",
    "5 t u p 1 d  l-0-s-e-r": "stupid  loser",
}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(13)
    rows = [
        (
            n,
            " ".join(
                [random_sentence(rng, 80), *rng.choices(INSULTS, k=3 * (n % 5 == 0))]
            ),
        )
        for n in range(400)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(400)] + [
        (0, 1),
        (1, None),
        (None, 1),
        (777, 1),
        (900, 0),
        (950, 0),
    ]
    return fit_toxicity(
        documents(spark, rows + edge_case_rows()),
        create_df(spark, LABELS_SCHEMA, labels),
    )


def test_obfuscated_words_are_restored(model):
    restored = model.restorer.restore(
        pa.array([f"Kalo {obfuscated} mi.\nVe." for obfuscated in OBFUSCATION_CASES])
    )
    assert restored.to_pylist() == [
        f"kalo {word} mi.\nve." for word in OBFUSCATION_CASES.values()
    ]


def test_plain_text_and_numbers_are_only_lowercased(model):
    texts = [
        random_sentence(random.Random(14), 200),
        "Kalo 1984, $15 ve 1 3 5 ni 10.4.0.1!",
        "",
        "\n",
    ]
    assert model.restorer.restore(pa.array(texts)).to_pylist() == [
        text.lower() for text in texts
    ]


def test_ngram_counts_are_independent_of_batching():
    texts = pa.array(["ab", "", "cdé f", "Gh."])
    assert (
        count_ngrams(texts) == count_ngrams(texts[:1]) + count_ngrams(texts[1:])
    ).all()


def test_obfuscation_does_not_change_toxicity_score(model):
    clean_text = random_sentence(random.Random(15), 80)
    texts = [
        clean_text,
        f"{clean_text} idiot, stupid loser",
        f"{clean_text} 1d10t, s t u p i d looooser",
    ]
    clean_score, toxic_score, obfuscated_score = model.score(pa.array(texts))
    assert clean_score < 0.05 and toxic_score > 0.9 and obfuscated_score == toxic_score


def test_edge_case_rows_score_low_and_pass_through_unchanged(spark, model):
    rows = [
        *edge_case_rows(),
        (1, "a1" * 20_000),
        (2, "a " * 20_000),
        (3, "!" * 50_000),
    ]
    input_df = documents(spark, [*rows, (4, "You stupid, worthless loser.")])
    assert all(
        0 <= score <= 1 for (score,) in input_df.select(toxicity_score(model)).collect()
    )
    assert bag(drop_toxic(input_df, model, 0.3)) == bag(documents(spark, rows))


@pytest.mark.parametrize(
    "rows", [[(1, "stupid"), (2, None)], []], ids=["unlabelled", "empty"]
)
def test_model_trained_without_labels_drops_no_rows(spark, rows):
    input_df = documents(spark, rows)
    assert drop_toxic(
        input_df, fit_toxicity(input_df, create_df(spark, LABELS_SCHEMA, [])), 0.3
    ).count() == len(rows)


def test_held_out_set_has_high_recall_and_low_false_positive_rate(spark, data_root):
    data_dir = data_root / "sf0.1"
    sql = Sql(data_dir).bind(toxicity_scores(spark, str(data_dir)))
    query = "SELECT toxic, avg(predicted) FROM result JOIN labels USING (doc_id) WHERE held_out GROUP BY toxic"
    positive_rates = dict(sql.rows(query))
    assert positive_rates[1] > 0.9 and positive_rates[0] < 0.01


def test_held_out_labels_do_not_leak_into_training(spark, data_root, tmp_path):
    data_dir = data_root / "sf0.001"
    labels = pq.read_table(data_dir / "labels.parquet")
    held_out_ids = {
        doc_id
        for doc_id in labels["doc_id"].to_pylist()
        if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    flipped_labels = [
        row | {"toxic": row["toxic"] ^ (row["doc_id"] in held_out_ids)}
        for row in labels.to_pylist()
    ]
    pq.write_table(
        pa.Table.from_pylist(flipped_labels, labels.schema), tmp_path / "labels.parquet"
    )
    shutil.copy(data_dir / "documents.parquet", tmp_path)

    scores = bag(toxicity_scores(spark, str(data_dir)))
    assert bag(toxicity_scores(spark, str(tmp_path))) == scores
    assert held_out_ids == {
        doc_id for doc_id, is_held_out, *_ in scores if is_held_out
    } & set(labels["doc_id"].to_pylist())
