"""Test source mixing against a reference implementation of budget redistribution."""

from collections import Counter

import pytest

from probelake.llm.mixing import replicate_documents, named_weights, plan_mixture
from probelake.llm.queries import mixed_sources
from tests.comparing import assert_same_rows, rows_of
from tests.llm.corpora import (
    make_documents_df,
    generate_text,
    read_document_rows,
    tokenize_words,
)


def reference_redistributed_targets(sizes: Counter) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (3, 1, 2)[index % 3] for index, source in enumerate(sorted_sources)
    }
    capped_targets = {}
    while True:
        remaining_budget = 1.5 * sizes.total() - sum(capped_targets.values())
        uncapped_weights = {
            source: weights[source] for source in sizes if source not in capped_targets
        }
        shares = {
            s: remaining_budget * w / sum(uncapped_weights.values())
            for s, w in uncapped_weights.items()
        }
        newly_capped = {
            s: 2.0 * sizes[s] for s, share in shares.items() if share > 2 * sizes[s]
        }
        if not newly_capped:
            return capped_targets | shares
        capped_targets |= newly_capped


def test_computes_sizes_targets_and_integer_copy_counts(spark, corpus):
    rows = [
        (doc_id, len(tokenize_words(text)), source)
        for doc_id, text, _, source in read_document_rows(corpus)
    ]
    sizes = Counter()
    for _, size, source in rows:
        sizes[source] += size
    targets = reference_redistributed_targets(sizes)
    mixed_rows = rows_of(mixed_sources(spark, corpus))
    expected = [
        (doc_id, size, sizes[source], targets[source]) for doc_id, size, source in rows
    ]
    assert_same_rows([row[:4] for row in mixed_rows], expected)
    for _, size, source_size, target, sampled_size, copies in mixed_rows:
        assert (
            sampled_size == size * copies
            and abs(copies - target / (source_size or 1)) < 1
        )


def test_sources_approximate_targets_with_broadcast_or_salted_join(spark):
    sources = ["hot", "hot", "hot", "rare", None, "unwanted"]
    documents_df = make_documents_df(
        spark, [(n, generate_text(5, n), "aa", sources[n % 6]) for n in range(12_000)]
    )
    weights = named_weights({"hot": 1, "rare": 9, None: 1})
    broadcast_df, salted_df = (
        replicate_documents(
            plan_mixture(
                documents_df, weights, 1, max_repeats=2.5, broadcast_bytes=threshold
            )
        )
        for threshold in (1 << 20, 0)
    )
    assert broadcast_df.columns == documents_df.columns
    output_rows = rows_of(broadcast_df)
    expected = {"rare": 5000, "hot": 3500, None: 3500}
    assert Counter(row[3] for row in output_rows) == pytest.approx(expected, rel=0.03)
    assert output_rows == rows_of(salted_df)


def test_more_trials_reduce_target_error_for_sources_with_long_documents(spark):
    rows = [
        (n, generate_text(2000 // (1 + n // 12), n), "aa", f"s{n % 12}")
        for n in range(600)
    ]

    def compute_relative_errors(**options) -> list[float]:
        plan_df = plan_mixture(
            make_documents_df(spark, rows), named_weights({}, 1), 1.5, 2, **options
        )
        shares_df = plan_df.selectExpr(
            "document.source", "size * copies / target AS share"
        )
        return [
            abs(share - 1) for _, share in rows_of(shares_df.groupBy("source").sum())
        ]

    single_trial_errors = compute_relative_errors(trials=1)
    default_errors = compute_relative_errors()
    assert all(
        best <= first + 1e-9
        for best, first in zip(default_errors, single_trial_errors, strict=True)
    )
    assert max(default_errors) < 0.05 < max(single_trial_errors)


def test_oversized_budget_caps_every_source_at_max_repeats(spark):
    documents_df = make_documents_df(
        spark, [(1, "a b", "aa", "x"), (2, "c", "aa", "y")]
    )
    plan_df = plan_mixture(
        documents_df, named_weights({}, others=1), total_share=9, max_repeats=3
    )
    assert rows_of(plan_df.select("target", "copies")) == [(3.0, 3), (6.0, 3)]
