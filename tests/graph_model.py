"""Brute-force graph isomorphism checks that try every blank node mapping."""

from collections import Counter
from itertools import permutations

from tests.model import RepositoryModel


def blank_node_labels(triples: set[tuple]) -> list[str]:
    return sorted(
        {
            triple[index]
            for triple in triples
            for index in (0, 3)
            if triple[index + 1] == "bnode"
        }
    )


def rename_blank_nodes(triples: set[tuple], mapping: dict[str, str]) -> set[tuple]:
    return {
        (
            mapping[s] if s_kind == "bnode" else s,
            s_kind,
            p,
            mapping[o] if o_kind == "bnode" else o,
            o_kind,
            *rest,
        )
        for s, s_kind, p, o, o_kind, *rest in triples
    }


def is_isomorphic(left: set[tuple], right: set[tuple]) -> bool:
    left_labels = blank_node_labels(left)
    right_labels = blank_node_labels(right)
    candidates = (
        rename_blank_nodes(left, dict(zip(left_labels, order)))
        for order in permutations(right_labels)
    )
    return len(left_labels) == len(right_labels) and right in candidates


def expected_store_report(input_dir: str) -> Counter:
    """Return the expected change to each indexable resource's graph after merging the additional harvest."""
    old, new = (
        {
            uri: triples
            for uri, triples in repository.graphs.items()
            if repository.is_indexable(uri)
        }
        for repository in (
            RepositoryModel(input_dir),
            RepositoryModel(input_dir, merges=[None]),
        )
    )

    def build_row(uri: str) -> tuple:
        if uri not in new:
            return uri, "deleted", 0, 0, 0
        change = (
            "inserted"
            if uri not in old
            else "same" if is_isomorphic(old[uri], new[uri]) else "changed"
        )
        return (
            uri,
            change,
            len(new[uri]),
            len(blank_node_labels(new[uri])),
            sum(bool(blank_node_labels({t})) for t in new[uri]),
        )

    return Counter(map(build_row, old.keys() | new.keys()))
