import hashlib
import random
from collections import Counter, defaultdict

import pytest

from tests.llm.support import (
    ascii_lower,
    best_id,
    documents,
    edge_case_rows,
    random_sentence,
)
from tests.support import bag
from tillhouse.llm.corpus import (
    KeepPolicy,
    filter_by_document_keys,
    select_hashed_texts,
)
from tillhouse.llm.exact_dedup import drop_exact_duplicates, group_exact_duplicates
from tillhouse.session import stage


@pytest.fixture(scope="module")
def rows():
    """Return skewed rows: a third are duplicates of one text, and another third have that text as a prefix."""
    rng = random.Random(2)
    common_text = random_sentence(rng, 40)
    texts = [
        (common_text, common_text + random_sentence(rng, 1), random_sentence(rng, 2))[
            n % 3
        ]
        for n in range(600)
    ]
    return [
        *enumerate([*texts, "Straße É", "STRAßE É", "straße é", "straße É "]),
        *edge_case_rows(),
    ]


def group_ids_by_text(rows) -> dict[str, list[int | None]]:
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[ascii_lower(text)].append(doc_id)
    return groups


@pytest.mark.parametrize("ids_in_memory", [1, 3, 1000])
@pytest.mark.parametrize(
    ("keep", "choose"), [(KeepPolicy.SMALLEST_ID, min), (KeepPolicy.LARGEST_ID, max)]
)
def test_groups_duplicates_across_range_partitions(
    spark, many_tasks, rows, keep, choose, ids_in_memory
):
    expected = Counter()
    for normalized_text, ids in group_ids_by_text(rows).items():
        canonical_id, digest = (
            best_id(ids, choose),
            hashlib.sha256(normalized_text.encode()).hexdigest(),
        )
        expected.update(
            (doc_id, canonical_id, len(ids), n == ids.index(canonical_id), digest)
            for n, doc_id in enumerate(ids)
        )
    groups_df = group_exact_duplicates(
        documents(spark, rows), keep, ids_in_memory=ids_in_memory
    )
    assert bag(groups_df.drop("text_hash")) == expected


def test_keeps_one_unmodified_row_per_group(spark, rows):
    input_df = documents(spark, rows)
    deduped_rows = bag(drop_exact_duplicates(input_df))
    assert deduped_rows <= bag(input_df)
    assert Counter(
        (row[0], ascii_lower(row[1])) for row in deduped_rows.elements()
    ) == Counter(
        (best_id(ids), normalized_text)
        for normalized_text, ids in group_ids_by_text(rows).items()
    )


def test_filter_by_document_keys_shuffles_each_join_side_once(
    spark, data_dir, configure, capsys
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    input_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    filter_by_document_keys(
        input_df, stage(select_hashed_texts(input_df).drop("text"))
    ).explain()
    assert capsys.readouterr().out.count("Exchange") == 2
