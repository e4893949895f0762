"""Convert messages and reindex requests into steps: individual updates and removals.

Every step has a ``position``, a sort key that totally orders steps as if a single consumer had processed
them sequentially. Sinks store it with each write and use it to resolve conflicts, so their final state
is independent of batch boundaries and replaying a batch is idempotent.
"""

from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphwake.operators.frames import stacked
from graphwake.operators.intake import UPDATE, is_update
from graphwake.operators.joins import semi_join, skew_join
from graphwake.operators.resources import get_cascade_parents
from graphwake.storage.scratch import Scratch
from graphwake.vocabulary import Vocabulary

# Compared field by field. `tick` is the clock value; within a tick, messages (lane 0) sort before requests
# (lane 1), each by number. A request's traversal sorts by level and URI, and parents rank before children.
POSITION_TYPE = "struct<tick: bigint, lane: int, number: bigint, level: int, visited: string, rank: int>"

# A step comes either from a message (`seq`) or from a request (`request_id`).
STEP_SCHEMA = (
    "seq bigint, request_id bigint, depth int, uri string, action string, arrived_ts timestamp, "
    f"position {POSITION_TYPE}"
)

FIRST_TICK = -(2**63)

_POSITION_PREFIX_FIELDS = ("tick", "lane", "number", "level", "visited")

# Each iteration multiplies the length of the incomplete parent chains by this factor.
_CHAIN_GROWTH_FACTOR = 4


class Clock(StrEnum):
    """The ordering mode for steps. An output folder must always use the same clock."""

    SEQUENCE = "sequence"
    """Order messages by ``seq``. A request sorts directly after the last message consumed before it."""

    ARRIVAL = "arrival"
    """Order messages and requests by arrival time."""


def position(
    tick: Column | int,
    lane: Column | int,
    number: Column | int = 0,
    level: Column | int = 0,
    visited: Column | str = "",
    rank: Column | int = 0,
) -> Column:
    """Build a position struct from columns or literals."""
    return F.struct(
        *(F.lit(field) for field in (tick, lane, number, level, visited, rank))
    ).cast(POSITION_TYPE)


def initial_position() -> Column:
    """Return the position assigned to a sink's initial contents, which sorts before every step."""
    return position(FIRST_TICK, lane=-1)


def position_after(df: DataFrame) -> Column:
    """Return a position after every row of ``df`` and before any later step, for maintenance operations."""
    max_position = df.agg(F.max("position")).first()[0]
    if max_position is None:
        return initial_position().withField("rank", F.lit(1))
    return position(*max_position[:-1], rank=max(max_position["rank"], 0) + 1)


def positions_after(steps: DataFrame, uri: Column) -> Column:
    """Return positions ordered by ``uri``, after all ``steps`` and before any later message or request."""
    tick, lane, number, level, *_ = steps.agg(
        F.coalesce(F.max("position"), initial_position())
    ).first()[0]
    return position(tick, lane, number, level + 1, visited=uri)


def is_original_step() -> Column:
    """Return whether a step comes from a message or a request, as opposed to replaying an earlier step."""
    return F.coalesce("seq", "request_id").isNotNull()


def reissue_superseded_steps(
    new_steps: DataFrame, previous_steps: DataFrame
) -> DataFrame:
    """Reissue late-arriving steps that were superseded by a replayed step with a different action.

    A redelivery is positioned after all steps known at the time, so it would override a removal that was still in
    flight. That removal is reissued directly after it, as is an update that in turn arrives late for the reissue.
    """
    min_tick = new_steps.agg(F.min("position.tick")).first()[0]
    overlapping_steps = semi_join(
        previous_steps.filter(F.col("position.tick") >= F.lit(min_tick)),
        new_steps,
        "uri",
    )
    step = F.struct("position", "action", "arrived_ts")
    latest_per_uri = (
        stacked(overlapping_steps, new_steps)
        .groupBy("uri")
        .agg(
            F.max(step).alias("last"),
            F.max(F.when(is_original_step(), step)).alias("asked"),
        )
    )
    next_position = F.col("last.position").withField(
        "rank", F.col("last.position.rank") + 1
    )
    return latest_per_uri.filter(F.col("last.action") != F.col("asked.action")).select(
        "uri",
        "asked.action",
        "asked.arrived_ts",
        F.lit(0).alias("depth"),
        next_position.alias("position"),
    )


def messages_to_changes(
    messages: DataFrame, clock: Clock = Clock.SEQUENCE
) -> DataFrame:
    """Convert each accepted message into a change record for ``changes_to_steps``."""
    tick = F.col("seq") if clock == Clock.SEQUENCE else F.unix_micros("received_ts")
    return messages.select(
        "seq",
        "uri",
        "action",
        F.col("received_ts").alias("arrived_ts"),
        *_position_prefix_columns(
            tick, lane=0, number=F.col("seq"), level=0, visited=""
        ),
    )


def visits_to_changes(visits: DataFrame, tick: Column) -> DataFrame:
    """Convert each URI visited by a reindex request into an update record for ``changes_to_steps``."""
    return visits.select(
        "request_id",
        "uri",
        F.lit(UPDATE).alias("action"),
        F.col("requested_ts").alias("arrived_ts"),
        *_position_prefix_columns(
            tick,
            lane=1,
            number=F.col("request_id"),
            level=F.col("depth"),
            visited=F.col("uri"),
        ),
    )


def _position_prefix_columns(
    tick: Column, **fields: Column | int | str
) -> list[Column]:
    """Return the position fields as top-level columns, except ``rank``, which depends on the cascade depth."""
    return [
        F.lit(value).alias(name) for name, value in {"tick": tick, **fields}.items()
    ]


def build_parent_chains(
    triples: DataFrame, vocabulary: Vocabulary, scratch: Scratch
) -> DataFrame:
    """Return the ``uri`` of each binary description with a parent, and the ``chain`` its updates cascade to.

    The chain starts with the resource itself, followed by its smallest parent, and continues as long
    as the parent is also a description. On a cycle, it stops before repeating a URI.
    """
    parents = get_cascade_parents(triples, vocabulary)
    chains = scratch.store(
        parents.select(
            "uri", F.array("uri", "parent").alias("chain"), F.lit(True).alias("is_open")
        )
    )
    while True:
        extended = chains
        for _ in range(_CHAIN_GROWTH_FACTOR - 1):
            extended = _extend_chains(extended, chains)
        chains = scratch.store(extended)
        if chains.filter("is_open").isEmpty():
            return chains.drop("is_open")


def _extend_chains(chains: DataFrame, known_chains: DataFrame) -> DataFrame:
    """Extend each open chain with the known chain of its last element."""
    suffixes = known_chains.toDF("last", "onward", "onward_is_open")
    joined = skew_join(
        chains.withColumn("last", F.element_at("chain", -1)), suffixes, "last", "left"
    )
    can_extend = F.col("is_open") & F.col("onward").isNotNull()
    extended = F.when(can_extend, F.array_union("chain", "onward")).otherwise(
        F.col("chain")
    )
    is_acyclic = F.size("longer") == F.size("chain") + F.size("onward") - 1
    is_open = can_extend & F.col("onward_is_open") & is_acyclic
    return joined.withColumn("longer", extended).select(
        "uri", F.col("longer").alias("chain"), is_open.alias("is_open")
    )


def cascade_to_parents(changes: DataFrame, chains: DataFrame) -> DataFrame:
    """Explode each change into a row for its own ``uri`` at ``depth`` 0 and, for updates, one per chain ancestor."""
    target_uris = F.coalesce(F.when(is_update(), F.col("chain")), F.array("uri"))
    other_cols = [name for name in changes.columns if name != "uri"]
    return skew_join(changes, chains, "uri", "left").select(
        *other_cols, F.posexplode(target_uris).alias("depth", "uri")
    )


def changes_to_steps(changes: DataFrame, chains: DataFrame) -> DataFrame:
    """Cascade changes into steps. Ancestors are positioned before their child, the most distant first."""
    step_position = position(*map(F.col, _POSITION_PREFIX_FIELDS), rank=-F.col("depth"))
    return (
        cascade_to_parents(changes, chains)
        .withColumn("position", step_position)
        .drop(*_POSITION_PREFIX_FIELDS)
    )


def step_totals(messages: DataFrame, chains: DataFrame) -> DataFrame:
    """Count message steps per URI and action, the only fields that their outcomes depend on.

    Messages are aggregated before the cascade, so individual steps are never materialized.
    """
    totals = messages.groupBy("uri", "action").agg(
        F.count("*").alias("steps"), F.max("seq").alias("last_seq")
    )
    return (
        cascade_to_parents(totals, chains)
        .groupBy("uri", "action")
        .agg(
            F.sum("steps").alias("steps"),
            F.sum(F.when(F.col("depth") > 0, F.col("steps")).otherwise(0)).alias(
                "cascaded"
            ),
            F.max("last_seq").alias("last_seq"),
        )
    )
