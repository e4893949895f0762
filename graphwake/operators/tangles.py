"""Canonical labelling of a small connected component whose nodes can't be distinguished by colour.

Uses individualization and refinement (McKay, 1981): individualize each node of one colour class in turn, refine the
other colours, and keep the result with the smallest digest. A node is pruned once it is known to be automorphic to
one already tried, which keeps cycles and cliques cheap.
"""

from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b

NodeColours = dict[str, str]

# Maps each node to its (edge label, neighbour) pairs.
AdjacencyList = dict[str, list[tuple[str, str]]]


def compute_canonical_form(
    colours: NodeColours, adjacency: AdjacencyList
) -> tuple[str, NodeColours]:
    """Return a digest that identifies the component up to isomorphism, and a unique canonical label per node."""
    adjacency = {
        node: [edge for edge in adjacency[node] if edge[1] in colours]
        for node in colours
    }
    _, rarest_colour = min(
        (size, colour) for colour, size in Counter(colours.values()).items()
    )
    labels_by_form, automorphisms, tried = {}, [], []
    for node in (node for node, colour in colours.items() if colour == rarest_colour):
        if node in _compute_orbit(tried, automorphisms) or any(
            _can_swap(node, other, adjacency) for other in tried
        ):
            continue
        tried.append(node)
        labels = _places(colours | {node: _digest(rarest_colour)}, adjacency)
        form = _digest(
            sorted(
                (labels[v], colours[v], _neighbour_signature(v, labels, adjacency))
                for v in labels
            )
        )
        node_by_label = {
            label: v for v, label in labels_by_form.setdefault(form, labels).items()
        }
        automorphisms.append({v: node_by_label[label] for v, label in labels.items()})
    return min(labels_by_form.items())


def _places(colours: NodeColours, adjacency: AdjacencyList) -> NodeColours:
    """Label nodes uniquely: refine colours until stable, then canonicalize each component of tied nodes separately."""
    num_colours = 0
    while num_colours < (num_colours := len(set(colours.values()))):
        colours = {
            node: _digest(colour, _neighbour_signature(node, colours, adjacency))
            for node, colour in colours.items()
        }
    class_sizes = Counter(colours.values())
    form_counts = Counter()
    for component in _connected_components(
        {node for node, colour in colours.items() if class_sizes[colour] > 1}, adjacency
    ):
        form, labels = compute_canonical_form(
            {node: colours[node] for node in component}, adjacency
        )
        form_counts[form] += 1
        colours |= {
            node: _digest(form, label, form_counts[form])
            for node, label in labels.items()
        }
    return colours


def _connected_components(
    nodes: set[str], adjacency: AdjacencyList
) -> Iterator[list[str]]:
    while nodes:
        component = [nodes.pop()]
        for node in component:
            neighbours = nodes.intersection(
                neighbour for _, neighbour in adjacency[node]
            )
            nodes -= neighbours
            component.extend(neighbours)
        yield component


def _compute_orbit(nodes: list[str], automorphisms: list[dict[str, str]]) -> set[str]:
    """Return the orbit of ``nodes`` under the known automorphisms."""
    orbit, frontier = set(), set(nodes)
    while frontier:
        orbit |= frontier
        frontier = {
            mapping[node] for mapping in automorphisms for node in frontier
        } - orbit
    return orbit


def _can_swap(u: str, v: str, adjacency: AdjacencyList) -> bool:
    return sorted(
        (edge_label, u if dst == v else dst) for edge_label, dst in adjacency[u]
    ) == sorted(adjacency[v])


def _neighbour_signature(
    node: str, colours: NodeColours, adjacency: AdjacencyList
) -> list[tuple[str, str]]:
    return sorted(
        (edge_label, colours[neighbour]) for edge_label, neighbour in adjacency[node]
    )


def _digest(*parts: object) -> str:
    return blake2b(repr(parts).encode(), digest_size=16).hexdigest()
