import random
import string
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.support import (
    ascii_lower,
    best_id,
    documents,
    edge_case_rows,
    random_sentence,
)
from tests.support import bag
from tillhouse.llm import bloom
from tillhouse.llm.corpus import KeepPolicy
from tillhouse.llm.line_dedup import drop_shared_lines


def brute_force_line_dedup(rows, choose) -> Counter:
    def normalize_line(line: str) -> str:
        return ascii_lower(line.strip(string.whitespace))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize_line(line)].add(doc_id)
    canonical_ids = {
        line: best_id(ids, choose)
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 40 and len(ids) >= 5
    }
    results = Counter()
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if canonical_ids.get(normalize_line(line), doc_id) == doc_id
        ]
        results[
            doc_id,
            "\n".join(retained_lines),
            len(lines),
            len(lines) - len(retained_lines),
        ] += 1
    return results


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    footer = random_sentence(rng, 12)
    below_threshold_line = random_sentence(rng, 12)
    footer_variants = [
        footer,
        f" \t{footer}\r",
        footer.encode().upper().decode(),
        f"\u00a0{footer}",
    ]
    rows = [
        (n, f"{random_sentence(rng, 9)}\n{footer_variants[n % 4]}\n\n{footer}")
        for n in range(60)
    ]
    rows += [
        (100 + n, f"{below_threshold_line}\n{below_threshold_line}") for n in range(4)
    ] * 2
    rows += [
        (200 + n, f"{'é' * 39}\n{'é' * 40}\n{'É' * 40 if n else ''}") for n in range(5)
    ]
    return [
        *rows,
        (None, footer),
        (300, "\n".join([footer] * 20_000)),
        *edge_case_rows(),
    ]


@pytest.mark.parametrize(
    ("keep", "choose"), [(KeepPolicy.SMALLEST_ID, min), (KeepPolicy.LARGEST_ID, max)]
)
def test_keeps_shared_lines_in_only_one_document(spark, rows, keep, choose):
    assert bag(
        drop_shared_lines(documents(spark, rows), keep=keep)
    ) == brute_force_line_dedup(rows, choose)


def test_saturated_bloom_filters_do_not_change_results(spark, rows):
    doubled_rows = rows + [(1000 + n, text) for n, (_, text) in enumerate(rows)]
    assert bag(
        drop_shared_lines(documents(spark, doubled_rows), max_broadcast_bytes=0)
    ) == brute_force_line_dedup(doubled_rows, min)


def test_folded_bloom_filter_has_no_false_negatives_and_few_false_positives():
    inserted_hashes, absent_hashes = np.random.default_rng(0).integers(
        0, 2**64, (2, 16_000), np.uint64
    )
    bloom_filter = bloom.empty_filter(2**20)
    bloom.insert(bloom_filter, inserted_hashes)
    folded_filter = bloom.fold(
        bloom_filter, 2 * len(inserted_hashes) // bloom.HASHES_PER_WORD
    )
    assert folded_filter.nbytes <= 4 * len(inserted_hashes)
    assert (
        bloom.might_contain(folded_filter, inserted_hashes).all()
        and bloom.might_contain(folded_filter, absent_hashes).mean() < 0.01
    )
