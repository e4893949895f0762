"""Test that approximate aggregates stay within their error bounds and suggestion models do well on held-out rows."""

import hashlib
from collections import Counter, defaultdict
from datetime import timedelta
from statistics import mean

import pytest

from graphwake.plans import activity, catalog, suggestions
from graphwake.statements import statement
from tests.model import RepositoryModel, accepted_messages
from tests.support import (
    BASE,
    V,
    row_multiset,
    graph,
    read_table,
    collect_rows,
    run_duckdb_query,
    read_output_table,
)


@pytest.fixture(params=["medium_dir", "tangled_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def is_close(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def messages_by_day(folder: str) -> dict[tuple, list]:
    repository_by_uri = {
        uri: repository
        for uri, repository, _ in run_duckdb_query(folder, statement("uri_parts"))[1]
    }
    daily_messages = defaultdict(list)
    for uri, row in accepted_messages(read_table(folder, "change_events")):
        daily_messages[repository_by_uri[uri], row.received_ts.date()].append(
            (uri, row)
        )
    return dict(daily_messages)


def test_changed_resource_counts_are_within_tolerance(spark, folder):
    daily_messages = messages_by_day(folder)
    results = collect_rows(activity.changed_resources_approx(spark, folder))
    assert sorted(row[:2] for row in results) == sorted(daily_messages)
    for row in results:
        week = [
            daily_messages.get((row.repository, row.day - timedelta(days=offset)), [])
            for offset in range(7)
        ]
        assert is_close(row.uris_day, len({uri for uri, _ in week[0]}))
        assert is_close(row.uris_week, len({uri for day in week for uri, _ in day}))


def test_delivery_lag_percentiles_are_within_tolerance(spark, folder):
    lags = {
        key: sorted(
            (row.received_ts - row.ts) // timedelta(milliseconds=1)
            for _, row in messages
            if row.ts
        )
        for key, messages in messages_by_day(folder).items()
    }
    results = collect_rows(activity.delivery_lag_approx(spark, folder))
    assert sorted(row[:2] for row in results) == sorted(
        key for key in lags if lags[key]
    )
    for row in results:
        exact_lags = lags[row[:2]]
        assert (row.messages, row.max_ms) == (len(exact_lags), exact_lags[-1])
        for quantile, estimate in (
            (0.5, row.p50_ms),
            (0.95, row.p95_ms),
            (0.99, row.p99_ms),
        ):
            ranks = [
                rank for rank, lag in enumerate(exact_lags, start=1) if lag == estimate
            ]
            assert (
                min(abs(rank - quantile * len(exact_lags)) for rank in ranks)
                <= 0.005 * len(exact_lags) + 1
            )


def test_hot_resource_counts_are_within_tolerance(spark, folder):
    counts = Counter(
        uri for uri, _ in accepted_messages(read_table(folder, "change_events"))
    )
    results = collect_rows(activity.hot_resources_approx(spark, folder))
    total = counts.total()
    assert {row.uri for row in results} >= {
        uri for uri, count in counts.items() if count >= 0.002 * total
    }
    for row in results:
        assert row.total == total
        assert abs(row.messages - counts[row.uri]) <= 0.001 * total <= counts[row.uri]


def test_predicate_statistics_are_within_tolerance(spark, folder):
    by_predicate = defaultdict(list)
    for row in read_table(folder, "triples"):
        by_predicate[row.p].append(row)
    results = collect_rows(catalog.predicate_statistics_approx(spark, folder))
    assert sorted(row.p for row in results) == sorted(by_predicate)
    for result in results:
        rows = by_predicate[result.p]
        assert (result.row_count, result.longest_object) == (
            len(rows),
            max(len(row.o) for row in rows),
        )
        assert is_close(result.resources, len({row.doc_uri for row in rows}))
        assert is_close(result.subjects, len({row.s for row in rows}))
        assert is_close(
            result.objects,
            len({(row.o, row.o_kind, row.o_datatype, row.o_lang) for row in rows}),
        )


def is_held_out(uri: str) -> bool:
    return hashlib.sha256(uri.encode()).hexdigest()[0] in "012"


def training_labels(labels: dict, group_key_fn) -> dict:
    """Return the training labels by group key, with all training labels under the key ``None``."""
    groups = defaultdict(list)
    for uri, label in sorted(labels.items(), key=lambda item: item[1]):
        if not is_held_out(uri):
            groups[group_key_fn(uri)].append(label)
            groups[None].append(label)
    return dict(groups)


def test_suggested_keys_meet_majority_class_baseline_per_type_set(
    spark, medium_dir, output
):
    repository = RepositoryModel(medium_dir)
    keys = {
        uri: repository.transform(uri)[1]
        for uri in list(repository.graphs)
        if repository.is_indexable(uri)
    }

    def get_types(uri: str) -> frozenset:
        return frozenset(repository.objects(uri, uri, V.rdf_type))

    group_labels = training_labels(
        {uri: key for uri, key in keys.items() if key is not None}, get_types
    )
    results = collect_rows(
        suggestions.transform_key_suggestion(spark, medium_dir, output.path)
    )
    assert {row.uri: row.known_key for row in results} == keys
    assert all(
        row.suggested_key in group_labels[None] and 0 <= row.confidence <= 1
        for row in results
    )

    test_rows = [row for row in results if row.role == "test"]
    assert {row.uri for row in test_rows} == {
        uri for uri, key in keys.items() if key is not None and is_held_out(uri)
    }
    accuracy = mean(row.suggested_key == row.known_key for row in test_rows)
    baseline_accuracy = mean(
        Counter(group_labels.get(get_types(row.uri), group_labels[None])).most_common(
            1
        )[0][0]
        == row.known_key
        for row in test_rows
    )
    assert accuracy >= baseline_accuracy - 0.02
    assert collect_rows(read_output_table(output, "evaluation")) == [
        (len(test_rows), pytest.approx(accuracy))
    ]


def test_scores_meet_indexable_rate_baseline_per_type_and_access(
    spark, medium_dir, output
):
    repository = RepositoryModel(medium_dir)
    labels = {uri: repository.is_indexable(uri) for uri in list(repository.graphs)}

    def get_group_key(uri: str) -> tuple:
        types = [
            name
            for name in repository.objects(uri, uri, V.rdf_type)
            if name.startswith(V.work_namespace)
        ]
        return frozenset(types), frozenset(
            repository.objects(uri, uri, V.access, "literal")
        )

    group_labels = training_labels(labels, get_group_key)
    results = collect_rows(
        suggestions.indexable_mark_suggestion(spark, medium_dir, output.path)
    )
    assert {row.uri: row.indexable for row in results} == labels
    assert all(
        0 <= row.score <= 1 and (row.role == "test") == is_held_out(row.uri)
        for row in results
    )

    test_rows = [row for row in results if row.role == "test"]
    brier_score = mean((row.score - row.indexable) ** 2 for row in test_rows)
    assert (
        brier_score
        <= mean(
            (
                mean(group_labels.get(get_group_key(row.uri), group_labels[None]))
                - row.indexable
            )
            ** 2
            for row in test_rows
        )
        + 0.01
    )
    assert collect_rows(read_output_table(output, "evaluation")) == [
        (len(test_rows), pytest.approx(brier_score))
    ]


def test_held_out_labels_do_not_leak_into_suggestions(spark, sample_dir, make_tables):
    def relabel_if_held_out(row: tuple) -> tuple:
        if is_held_out(row.doc_uri) and (
            row.p == V.has_transform or row.o == V.indexable
        ):
            return row._replace(o="urn:idx#other")
        return row

    headers = read_table(sample_dir, "link_headers")
    relabelled_dir = make_tables(
        triples=[relabel_if_held_out(row) for row in read_table(sample_dir, "triples")],
        link_headers=headers,
    )
    score_dfs = [
        suggestions.indexable_mark_suggestion(spark, f).select("uri", "score")
        for f in (sample_dir, relabelled_dir)
    ]
    assert row_multiset(score_dfs[0]) == row_multiset(score_dfs[1])
    key_dfs = [
        suggestions.transform_key_suggestion(spark, f).filter("role = 'train'")
        for f in (sample_dir, relabelled_dir)
    ]
    assert row_multiset(key_dfs[0]) == row_multiset(key_dfs[1])


def test_no_key_is_suggested_without_training_rows(spark, make_tables):
    result_df = suggestions.transform_key_suggestion(
        spark, make_tables(triples=graph(BASE))
    )
    assert collect_rows(result_df) == [(BASE, "unkeyed", None, None, None)]
