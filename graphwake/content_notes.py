"""Digests of the content last delivered to each sink for each resource."""

from collections.abc import Mapping, Sequence
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphwake.harvest import Harvest
from graphwake.operators.dispatch import (
    RETRIABLE,
    ContentRequirement,
    SinkSpec,
    explode_sink_outcomes,
)
from graphwake.operators.frames import stacked
from graphwake.operators.intake import UPDATE, is_update
from graphwake.operators.picks import last_per_key
from graphwake.operators.resources import compute_digests_for_uris
from graphwake.operators.steps import POSITION_TYPE, initial_position
from graphwake.storage.folders import Location
from graphwake.storage.journal import KeyedTable

KEY_COLUMNS = ["uri", "sink"]


class ContentDigestStore(KeyedTable):
    """Stores the content ``digest``, or the ``failure`` of the last update, keyed by ``uri`` and ``sink``.

    Each record is versioned by the position of its step, so a late-arriving update that leaves the sinks unchanged
    doesn't overwrite the record either.
    """

    def __init__(self, location: Location):
        version_type = f"struct<position: {POSITION_TYPE}, serial: bigint>"
        schema = f"uri string, sink string, digest bigint, failure string, version {version_type}"
        super().__init__(location, schema, KEY_COLUMNS, "version")

    def marks(self) -> dict[str, int]:
        """Return the high-water marks for the steps and for each harvested table."""
        last_batch_name = "".join(self.batches()[-1:])
        return {
            table: int(serial)
            for table, serial in batched(last_batch_name.split("-")[1:], 2)
        }

    def note(self, records_df: DataFrame, high_water_marks: Mapping[str, int]) -> None:
        """Append records, encoding the high-water marks in the batch name.

        Each record carries the ``position`` of its resource's last step, if any.
        """
        self.tidy()
        serial = self.next_serial()
        version = F.struct(F.coalesce("position", initial_position()), F.lit(serial))
        batch_name = "-".join(
            [
                str(serial),
                *(f"{table}-{mark}" for table, mark in high_water_marks.items()),
            ]
        )
        self.append(records_df.withColumn("version", version), batch_name)

    def note_deliveries(
        self, steps: DataFrame, harvest: Harvest, specs: Sequence[SinkSpec]
    ) -> None:
        """Record the digest or failure of the latest step per URI and sink. ``steps`` must include ``outcomes``."""
        outcomes = explode_sink_outcomes(
            steps.select("uri", "position", "outcomes"), [spec.name for spec in specs]
        )
        updated_uris = steps.filter(is_update()).select("uri").distinct()
        latest = with_digests(
            last_per_key(outcomes, KEY_COLUMNS, "position"),
            updated_uris,
            harvest,
            specs,
        )
        self.note(
            latest.withColumn(
                "failure", F.when(F.col("outcome").isin(*RETRIABLE), F.col("outcome"))
            ),
            self.marks(),
        )


def with_digests(
    outcomes: DataFrame,
    resources: DataFrame,
    harvest: Harvest,
    specs: Sequence[SinkSpec],
) -> DataFrame:
    """Add the ``digest`` of the delivered content for each ``uri`` and ``sink`` whose ``outcome`` is an update.

    ``resources`` must contain each of those URIs exactly once. Sinks that require no content get digest 0.
    """
    digest_dfs = [
        outcomes.select(*KEY_COLUMNS, F.lit(0).cast("bigint").alias("digest")).limit(0)
    ]
    for kind in (
        ContentRequirement.NAMED_FIELDS,
        ContentRequirement.RDF,
        ContentRequirement.EXPORT,
    ):
        if sink_names := [spec.name for spec in specs if spec.content_type == kind]:
            digest_dfs.append(
                _compute_digests(kind, resources, harvest).withColumn(
                    "sink", F.explode(F.lit(sink_names))
                )
            )
    joined = outcomes.join(
        stacked(*digest_dfs).select(*KEY_COLUMNS, "digest"), KEY_COLUMNS, "left"
    )
    return joined.withColumn(
        "digest", F.when(F.col("outcome") == UPDATE, F.zeroifnull("digest"))
    )


def _compute_digests(kind: str, resources: DataFrame, harvest: Harvest) -> DataFrame:
    """Compute the ``digest`` for each ``uri`` that has content of the given kind."""
    if kind == ContentRequirement.RDF:
        return compute_digests_for_uris(resources, harvest.triples)
    content = (
        F.col("content")
        if kind == ContentRequirement.EXPORT
        else F.to_json(F.sort_array("fields"))
    )
    return harvest.with_content(kind, resources).withColumn(
        "digest", F.xxhash64(content)
    )
