"""Sample a corpus to target weights by allocating a token budget over a hierarchy, such as domain, language, source."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from graphwake.llm.frames import checkpoint_result, join_lookup, workspace
from graphwake.operators.joins import skew_join

_SAMPLE_KEY_BITS = 62


@dataclass(frozen=True)
class MixtureLevel:
    """One level of the hierarchy: the column that assigns documents to nodes, and the relative weights of siblings.

    A weight is looked up by the node's full path, e.g. ``("books", "de")``, then by its name, e.g. ``"de"``, and
    defaults to ``other_weight``. Null is treated as a regular node name. A weight of 0 excludes the whole subtree.
    """

    node: Column | str
    weights: Mapping[str | tuple[str, ...], float] = field(default_factory=dict)
    other_weight: float = 1.0


@dataclass(frozen=True)
class MixtureRecipe:
    """Mixture settings: the hierarchy, the token budget (None: the corpus size) and the maximum number of epochs."""

    levels: Sequence[MixtureLevel]
    budget: int | None = None
    max_epochs: float = 1.0
    seed: int = 0

    def path(self) -> Column:
        nodes = (
            F.col(level.node) if isinstance(level.node, str) else level.node
            for level in self.levels
        )
        return F.array(*(node.cast("string") for node in nodes))

    def weight(self, path: Column, depth: int) -> Column:
        """Return the weight of the node at the 1-based ``depth`` of ``path``."""
        level = self.levels[depth - 1]
        weight = F.lit(float(level.other_weight))
        for key, value in sorted(
            level.weights.items(), key=lambda item: isinstance(item[0], tuple)
        ):
            matches = (
                F.slice(path, 1, depth) == F.lit(list(key))
                if isinstance(key, tuple)
                else path[depth - 1] == key
            )
            weight = F.when(matches, float(value)).otherwise(weight)
        return weight

    def lot(self, doc_id: Column, epoch: Column) -> Column:
        """Return the sample key, a seeded hash that determines a document's order within an epoch."""
        return F.shiftrightunsigned(
            F.xxhash64(F.lit(self.seed), epoch, doc_id), 64 - _SAMPLE_KEY_BITS
        )


def sample_mixture(
    documents: DataFrame,
    recipe: MixtureRecipe,
    token_count: Column,
    id_column: str = "doc_id",
    epoch_column: str = "epoch",
) -> DataFrame:
    """Sample the mixture, returning each row once for every 0-based epoch in which it is selected.

    A leaf whose budget is 2.3 times its token count emits all its documents twice, followed by the prefix of a
    third, seeded ordering that best matches the remainder. It therefore misses its budget by at most half a document.

    Null and negative token counts are treated as 0. Such rows (e.g. empty texts) are sampled normally but use no
    budget, and a leaf without tokens yields no rows. Rows with the same id, or with null ids, share a sample key and
    are sampled together. An existing ``epoch_column`` is overwritten and all other columns are preserved. The result
    is independent of partitioning, and empty input yields no rows.
    """
    plan = plan_mixture(documents, recipe, token_count, id_column).select(
        F.col("path").alias("key"), "epochs", "cut"
    )
    joined, lookup_column = join_lookup(documents, recipe.path(), plan)
    leaf = F.col(lookup_column)
    num_copies = (
        leaf["epochs"]
        + (recipe.lot(F.col(id_column), leaf["epochs"]) < leaf["cut"]).cast("int")
    ).cast("int")
    return (
        joined.filter(num_copies > 0)
        .withColumn(epoch_column, F.explode(F.sequence(F.lit(0), num_copies - 1)))
        .drop(lookup_column)
    )


def plan_mixture(
    documents: DataFrame,
    recipe: MixtureRecipe,
    token_count: Column,
    id_column: str = "doc_id",
) -> DataFrame:
    """Return the path, tokens, budget, full epochs and partial-epoch cutoff of each contributing leaf."""
    size = F.greatest(token_count.cast("long"), F.lit(0))
    doc_sizes = documents.select(
        recipe.path().alias("path"), F.col(id_column).alias("id"), size.alias("size")
    )
    with workspace(documents.sparkSession) as scratch:
        doc_sizes = scratch.store(doc_sizes)
        leaves = doc_sizes.groupBy("path").agg(
            F.sum("size").alias("tokens"), F.count("*").alias("documents")
        )
        leaves = scratch.store(leaves)
        leaves = leaves.join(_allocate_leaf_budgets(leaves, recipe), "path").withColumn(
            "epochs", F.expr("budget div tokens")
        )
        leaves = scratch.store(leaves)
        return checkpoint_result(
            leaves.join(_compute_cutoffs(doc_sizes, leaves, recipe), "path").drop(
                "documents"
            )
        )


def _allocate_leaf_budgets(leaves: DataFrame, recipe: MixtureRecipe) -> DataFrame:
    """Allocate the token budget top-down, one level at a time.

    A node's supply is the sum over its leaves. Siblings split their parent's budget by weight, and any shortfall is
    redistributed to the other siblings. A shortfall therefore only propagates up when all siblings are exhausted.
    """
    path = F.col("path")
    depths = range(1, len(recipe.levels) + 1)
    has_positive_weight = (
        F.array_min(F.array(*(recipe.weight(path, depth) for depth in depths))) > 0
    )
    leaf_supplies = leaves.filter(has_positive_weight).withColumn(
        "supply", F.floor(F.col("tokens") * recipe.max_epochs)
    )

    total_budget = F.sum("tokens") if recipe.budget is None else F.lit(recipe.budget)
    budgets = leaves.groupBy(F.slice(path, 1, 0).alias("path")).agg(
        total_budget.alias("budget")
    )
    supply, weight = F.col("supply"), F.col("weight")
    sibling_window = Window.partitionBy("parent")
    for depth in depths:
        nodes = leaf_supplies.filter(supply > 0).groupBy(
            F.slice(path, 1, depth).alias("path")
        )
        nodes = nodes.agg(F.sum(supply).alias("supply"))
        nodes = nodes.withColumns(
            {
                "weight": recipe.weight(path, depth),
                "parent": F.slice(path, 1, depth - 1),
            }
        )
        # Each node's rate is the tokens per unit of weight, assuming all siblings that run out earlier are exhausted.
        # A wrong assumption underestimates the rate, so the maximum over the siblings is the correct one.
        exhausted_supply = (
            F.sum(supply).over(sibling_window.orderBy(supply / weight, path)) - supply
        )
        remaining_weight = F.sum(weight).over(
            sibling_window.orderBy((supply / weight).desc(), path.desc())
        )
        budgets = (
            nodes.join(budgets.withColumnRenamed("path", "parent"), "parent")
            .withColumn("rate", (F.col("budget") - exhausted_supply) / remaining_weight)
            .select(
                "path",
                F.least(supply, weight * F.max("rate").over(sibling_window)).alias(
                    "budget"
                ),
            )
        )
    return budgets.withColumn("budget", F.round("budget").cast("long"))


def _compute_cutoffs(
    doc_sizes: DataFrame, leaves: DataFrame, recipe: MixtureRecipe
) -> DataFrame:
    """Return the exclusive sample key cutoff for each leaf's final, partial epoch.

    To avoid sorting a whole leaf, its n sample keys are aggregated into about sqrt(n) ranges, and only the range in
    which the budget runs out is examined key by key.
    """
    range_width = F.expr(f"{1 << _SAMPLE_KEY_BITS} div ceil(sqrt(documents))")
    remainders = leaves.select(
        "path",
        "epochs",
        (F.col("budget") % F.col("tokens")).alias("rest"),
        range_width.alias("width"),
    )
    keyed_docs = skew_join(doc_sizes, remainders, "path").withColumn(
        "lot", recipe.lot(F.col("id"), F.col("epochs"))
    )
    keyed_docs = keyed_docs.withColumn("range", F.expr("lot div width"))

    def with_remaining_budget(df: DataFrame, order_column: str) -> DataFrame:
        totals = df.groupBy("path", "rest", order_column).agg(
            F.sum("size").alias("size")
        )
        preceding_tokens = F.sum("size").over(
            Window.partitionBy("path").orderBy(order_column)
        ) - F.col("size")
        return totals.withColumn("rest", F.col("rest") - preceding_tokens)

    boundary_ranges = (
        with_remaining_budget(keyed_docs, "range")
        .filter("rest >= 0 AND rest < size")
        .drop("size")
    )
    boundary_keys = with_remaining_budget(
        keyed_docs.drop("rest").join(boundary_ranges, ["path", "range"]), "lot"
    )
    first_excluded_key = F.min(F.when(F.col("size") >= 2 * F.col("rest"), F.col("lot")))
    return boundary_keys.groupBy("path").agg(
        F.coalesce(first_excluded_key, F.max("lot") + 1).alias("cut")
    )
