"""Resolve the outcomes of updates that wait for their content to be fetched."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphwake.functions.times import elapsed_exceeds
from graphwake.operators.frames import stacked
from graphwake.operators.intake import UPDATE, is_update
from graphwake.operators.ordered import highest, with_running_aggregates
from graphwake.storage.scratch import Scratch

AFTER_WAIT = "after_wait"
AT_ONCE = "at_once"
SUPERSEDED = "superseded"


def resolve_wait_outcomes(
    steps: DataFrame, responses: DataFrame, timeout: timedelta, scratch: Scratch
) -> DataFrame:
    """Return each step with its ``outcome`` and the ``fetch_id`` of the last response it stored.

    ``steps`` has ``uri``, ``time``, ``seq`` and ``action``; ``responses`` has ``uri``, ``time``, ``fetch_id`` and
    ``is_ok``. Rows are deduplicated and processed in time order, responses first on ties. An update stores the latest
    prior response if it succeeded, and every successful one that arrives within ``timeout`` and before the resource's
    next step. The outcome is null for a removal, and for an update that has neither stored content nor been superseded.

    Each row depends only on the preceding step and the preceding response, so a hot key is spread over many
    tasks, and its updates are never joined to its responses.
    """
    timeline = scratch.store(stacked(steps, responses).distinct())
    is_step = F.col("seq").isNotNull()
    step = F.struct("time", "seq", "action")
    response = F.struct("time", "fetch_id")
    windowed = with_running_aggregates(
        timeline,
        ["uri"],
        ["time", "seq", "fetch_id"],
        scratch,
        last_step=highest(F.when(is_step, step)),
        last_response=highest(
            F.when(~is_step, F.struct(response.alias("response"), "is_ok"))
        ),
    )

    def build_candidate(
        target_step: Column, outcome: Column, stored_response: Column
    ) -> Column:
        return F.struct(
            target_step.alias("step"),
            outcome.alias("outcome"),
            stored_response.alias("stored"),
        )

    has_content = is_update() & F.col("last_response.is_ok")
    current_candidate = build_candidate(
        step,
        F.when(has_content, AT_ONCE),
        F.when(has_content, F.col("last_response.response")),
    )
    has_pending_update = (F.col("last_step.action") == UPDATE) & ~elapsed_exceeds(
        timeout, F.col("last_step.time"), F.col("time")
    )
    pending_candidate = build_candidate(
        F.col("last_step"),
        F.when(is_step, SUPERSEDED).otherwise(AFTER_WAIT),
        F.when(~is_step, response),
    )
    candidates = F.array(
        F.when(is_step, current_candidate),
        F.when(has_pending_update & (is_step | F.col("is_ok")), pending_candidate),
    )

    # For each step, pick the candidate with the latest response, falling back to one with a non-null outcome.
    best_candidate = F.max(F.struct("stored", "outcome")).alias("decisive")
    resolved = (
        windowed.select("uri", F.inline(F.array_compact(candidates)))
        .groupBy("uri", "step")
        .agg(best_candidate)
    )
    return resolved.select(
        "uri", "step.*", "decisive.outcome", "decisive.stored.fetch_id"
    )
