"""An example of a custom sink."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphwake.functions.rdf_terms import LITERAL
from graphwake.operators.dispatch import ContentRequirement
from graphwake.operators.joins import skew_join
from graphwake.sinks.base import FallibleSink, ContentJoiner
from graphwake.storage.folders import Location


class TitleSink(FallibleSink):
    """Stores each resource's lexicographically smallest title. Updates fail for resources without a title."""

    content_type = ContentRequirement.RDF
    columns = "title string"

    def __init__(self, output: Location, title_predicate: str, name: str = "titles"):
        super().__init__(output, name)
        self.title_predicate = title_predicate

    def update(self, updates: DataFrame, with_content: ContentJoiner) -> DataFrame:
        graphs = with_content(updates.select("uri").distinct())
        is_title = (F.col("p") == self.title_predicate) & (F.col("o_kind") == LITERAL)
        resource_titles = graphs.filter(is_title & (F.col("s") == F.col("uri")))
        joined = skew_join(
            updates,
            resource_titles.groupBy("uri").agg(F.min("o").alias("title")),
            "uri",
            "left",
        )
        return joined.withColumn("reason", F.when(F.col("title").isNull(), "no_title"))

    def remove(self, removals: DataFrame) -> DataFrame:
        return removals.withColumn("deleted", F.lit(True))
