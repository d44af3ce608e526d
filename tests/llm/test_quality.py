import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.support import documents, edge_case_rows, random_sentence
from tests.support import Sql, bag, create_df
from tillhouse.llm.quality import clean_documents, judge_quality, line_rejection_reason
from tillhouse.llm.queries import quality_verdicts

# Synthetic lines mapped to their expected rejection reason, or None if the line passes.
LINE_REJECTION_CASES = {
    "The harbour was quiet that morning.": None,
    "Really?!": None,
    "It costs $5 at most, or 10% less on Sundays.": None,
    "The sentence ended. Then came an address": None,
    "今日は晴れです。": None,
    "これが私の home です。": None,
    "We found that a > b holds in all of the many cases we tried.": None,
    " \t": None,
    "Home | Products | About us | Contact.": "navigation",
    "Shop » Garden » Spades": "navigation",
    "  Read more...": "navigation",
    "Copyright 2020. All Rights Reserved.": "boilerplate",
    "This site uses cookies.": "boilerplate",
    "cheap spades best spades buy spades": "punctuation",
    "BUY!! NOW!! TODAY!!": "punctuation",
    "win### big$$$ money&&& now.": "punctuation",
}


def reference_base_metrics(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + n
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for n in range(8)
        }
    )
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_line_rejection_reasons(spark):
    lines_df = create_df(
        spark, "line string", [(line,) for line in LINE_REJECTION_CASES]
    )
    assert (
        dict(lines_df.select("line", line_rejection_reason(F.col("line"))).collect())
        == LINE_REJECTION_CASES
    )


def test_base_metrics_match_reference(spark):
    rng = random.Random(11)
    texts = [
        "a " * 8,
        "a " * 9,
        "x\n x\nx\n\n\nx\r",
        "spam " * 100_000,
        "\n".join(LINE_REJECTION_CASES),
    ]
    texts += [
        "".join(rng.choices(["a ", "b\n", "a\t"], k=rng.randrange(80)))
        for _ in range(100)
    ]
    rows = [*enumerate(texts), *edge_case_rows()]
    columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    metrics_df = judge_quality(documents(spark, rows)).select(*columns)
    assert bag(metrics_df) == Counter(
        (doc_id, *reference_base_metrics(text)) for doc_id, text in rows
    )


def test_distinguishes_ngrams_that_differ_only_mid_word(spark):
    rng = random.Random(18)
    rows = [
        (n, " ".join(rng.choices(["cat", "cot"], [1 + n % 4, 1], k=rng.randrange(90))))
        for n in range(200)
    ]
    metrics_df = judge_quality(documents(spark, rows)).select(
        "doc_id", "n_repeat_words"
    )
    assert dict(metrics_df.collect()) == {
        doc_id: reference_base_metrics(text)[4] for doc_id, text in rows
    }


def test_drops_rejected_lines_and_documents_with_too_much_text_removed(spark):
    body = random_sentence(random.Random(12), 25)
    menu = " | ".join(f"Item {n}" for n in range(40))
    rows = [
        (1, body),
        (3, f"Home\n{body}\n\nAll rights reserved."),
        (4, f"{body}\n{menu}"),
        (5, "Short."),
        (6, None),
    ]
    cleaned_df = clean_documents(documents(spark, [*rows, (1, body)]))
    expected_df = documents(spark, [(1, body), (1, body), (3, f"{body}\n")])
    assert cleaned_df.dtypes == expected_df.dtypes and bag(cleaned_df) == bag(
        expected_df
    )


def test_verdicts_match_quality_labels(spark, data_dir):
    sql = Sql(data_dir).bind(quality_verdicts(spark, data_dir))
    from_clause = "FROM result JOIN labels USING (doc_id) WHERE NOT base_failed"
    keep_rate_by_label = dict(
        sql.rows(f"SELECT quality, avg(kept::INT) {from_clause} GROUP BY quality")
    )
    assert keep_rate_by_label[1] > 0.99 and keep_rate_by_label[0] < 0.1


@pytest.mark.parametrize("operator", [judge_quality, clean_documents])
def test_plan_computes_metrics_once_without_python_udfs_or_shuffle(
    spark, data_dir, capsys, operator
):
    operator(spark.read.parquet(f"{data_dir}/documents.parquet")).explain()
    plan = capsys.readouterr().out
    assert not re.search("Python|Arrow|Exchange", plan) and plan.count("UTF-32") == 1
