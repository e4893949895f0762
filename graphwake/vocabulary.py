"""The RDF terms and URL segments a repository uses for resource types, links and change events."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Vocabulary:
    """IRIs and URL segments that the jobs match on.

    A deployment with different namespaces can override individual fields in a
    ``vocabulary.json`` next to its input tables.
    """

    # Predicates.
    rdf_type: str = "urn:rdf#type"
    rdf_first: str = "urn:rdf#first"
    rdf_rest: str = "urn:rdf#rest"
    contains: str = "urn:ldp#contains"
    has_parent: str = "urn:repo#hasParent"
    has_transform: str = "urn:idx#hasIndexingTransformation"
    title: str = "urn:dc#title"
    subject: str = "urn:dc#subject"
    broader: str = "urn:work#broader"
    access: str = "urn:work#access"

    # Types.
    indexable: str = "urn:idx#Indexable"
    binary_description: str = "urn:repo#NonRdfSourceDescription"
    repository_root: str = "urn:repo#RepositoryRoot"
    work_namespace: str = "urn:work#"

    # The empty RDF list, and the datatype namespace for unquoted numeric and boolean literals.
    rdf_nil: str = "urn:rdf#nil"
    datatype_namespace: str = "urn:xsd#"

    # Matches any term in the indexing namespace, including terms with an unexpanded prefix.
    indexing_term_pattern: str = "idx[#:]"

    # Event types.
    node_added: str = "urn:repo#NODE_ADDED"
    node_removed: str = "urn:repo#NODE_REMOVED"

    # URL segments of the repository's HTTP API.
    description_suffix: str = "/fcr:metadata"
    export_suffix: str = "/fcr:export?skipBinary=true"
    transform_infix: str = "/fcr:transform/"
    system_segment: str = "/repo:system/"
