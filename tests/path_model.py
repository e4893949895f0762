"""Reference evaluator for transform programs that interprets path expressions directly, one resource at a time."""

import re
from collections import defaultdict
from functools import cache

from tests.model import RepositoryModel
from tests.support import V


@cache
def _split_top_level(path: str, separator: str) -> list[str]:
    """Split ``path`` on ``separator``, ignoring separators inside brackets."""
    parts, depth = [""], 0
    for character in path:
        depth += (character in "(<[") - (character in ")>]")
        if character == separator and depth == 0:
            parts.append("")
        else:
            parts[-1] += character
    return [part.strip() for part in parts]


def evaluate_program_fields(
    repository: RepositoryModel, rules: list[tuple]
) -> dict[tuple[str, str], set[str]]:
    """Return the values for each ``(uri, field)`` pair, omitting pairs with no values."""
    adjacency = defaultdict(set)
    for uri, triples in repository.graphs.items():
        for s, s_kind, p, o, o_kind, _, language in triples:
            subject_node = s, s_kind, uri if s_kind == "bnode" else None
            object_node = o, o_kind, uri if o_kind == "bnode" else language
            adjacency[f"<{p}>", subject_node].add(object_node)
            if o_kind != "literal":
                adjacency[f"^<{p}>", object_node].add(subject_node)

    def evaluate_path(path: str, nodes: set) -> set:
        if len(alternatives := _split_top_level(path, "|")) > 1:
            return set().union(
                *(evaluate_path(alternative, nodes) for alternative in alternatives)
            )
        if len(steps := _split_top_level(path, "/")) > 1:
            return evaluate_path("/".join(steps[1:]), evaluate_path(steps[0], nodes))
        if match := re.fullmatch(r"(.*)\[@([^\]]*)\]", path):
            return {
                node
                for node in evaluate_path(match[1], nodes)
                if node[1:] == ("literal", match[2])
            }
        if match := re.fullmatch(r"(.*)\[(<[^>]*>) is <([^>]*)>\]", path):
            return {
                node
                for node in evaluate_path(match[1], nodes)
                if (match[3], "uri", None) in adjacency[match[2], node]
            }
        if path[-1] in "+*":
            visited = set(nodes) if path[-1] == "*" else set()
            while nodes := evaluate_path(path[:-1], nodes) - visited:
                visited |= nodes
            return visited
        return (
            evaluate_path(path[1:-1], nodes)
            if path[0] == "("
            else set().union(*(adjacency[path, node] for node in nodes))
        )

    fields = defaultdict(set)
    for uri in list(repository.graphs):
        source, transform_key = repository.transform(uri)
        program_rules = [rule for rule in rules if rule.transform_key == transform_key]
        matching_types = {rule.rdf_type for rule in program_rules} & set(
            repository.objects(uri, source, V.rdf_type)
        )
        for rule in program_rules:
            if rule.rdf_type == min(matching_types, default=None):
                end_nodes = evaluate_path(rule.path, {(source, "uri", None)})
                fields[uri, rule.field] |= {
                    text for text, kind, _ in end_nodes if kind != "bnode"
                }
    return {key: values for key, values in fields.items() if values}
