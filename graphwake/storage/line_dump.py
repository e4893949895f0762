"""Export of all graphs as plain N-Triples files, which any triple store can bulk load.

A trailing comment on each line identifies the resource whose graph it belongs to. The files are
partitioned by a hash of that resource, so a single graph can be read without a full scan.
"""

import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphwake.functions.rdf_text import ntriples_line
from graphwake.storage.folders import SUCCESS_MARKER_OPTIONS, Location

_COMMENT_SEPARATOR = " # "


class LineDump:
    """The N-Triples dumps in ``folder``. Reads use the latest complete dump."""

    def __init__(self, folder: Location):
        self.folder = folder

    def write(self, triples: DataFrame, buckets: int) -> None:
        """Write each graph's distinct lines. A bucket skewed by a very large graph is split across tasks."""
        lines_df = triples.select("doc_uri", ntriples_line().alias("line")).distinct()
        text_df = lines_df.select(
            _with_owner_comment(F.col("line"), F.col("doc_uri")).alias("value"),
            _bucket_id(F.col("doc_uri"), F.lit(buckets)).alias("bucket"),
            F.lit(buckets).alias("buckets"),
        )
        target = self.folder / f"{time.time_ns():020d}"
        writer = text_df.hint("rebalance", "bucket").write.options(
            **SUCCESS_MARKER_OPTIONS
        )
        writer.partitionBy("buckets", "bucket").text(target.path)

    def read(self, resource: str | None = None) -> DataFrame:
        """Return ``doc_uri`` and ``line`` for all graphs, or only for the graph of ``resource``."""
        spark = self.folder.spark
        latest_dump = Location(
            spark, self.folder.glob("*/_SUCCESS")[-1].rpartition("/")[0]
        )
        if not latest_dump.glob("buckets=*"):
            return spark.range(0).select(
                F.lit("").alias("doc_uri"), F.lit("").alias("line")
            )
        text_df = spark.read.text(latest_dump.path, lineSep="\n")
        comment = F.substring_index("value", _COMMENT_SEPARATOR, -1)
        doc_uri, original_line = (
            F.url_decode(F.get(F.split(comment, " "), index)) for index in (0, 1)
        )
        if resource is not None:
            text_df = text_df.filter(
                (F.col("bucket") == _bucket_id(F.lit(resource), F.col("buckets")))
                & (doc_uri == resource)
            )
        line = F.left(
            "value", F.length("value") - F.length(comment) - len(_COMMENT_SEPARATOR)
        )
        return text_df.select(
            doc_uri.alias("doc_uri"), F.coalesce(original_line, line).alias("line")
        )


def _with_owner_comment(line: Column, doc_uri: Column) -> Column:
    """Append ``doc_uri`` as a comment. If a malformed URI adds a line feed, escape it and append the original line too."""
    encoded_original = F.when(line.contains("\n"), F.url_encode(line))
    escaped_line = F.replace(line, F.lit("\n"), F.lit("\\u000A"))
    return F.concat(
        escaped_line,
        F.lit(_COMMENT_SEPARATOR),
        F.concat_ws(" ", F.url_encode(doc_uri), encoded_original),
    )


def _bucket_id(uri: Column, buckets: Column) -> Column:
    return F.pmod(F.xxhash64(uri), buckets).cast("int")
