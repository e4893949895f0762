"""Exact detection of repeated passages using prefix-partitioned, word-level suffix trees.

Shuffling every suffix to its subtree with enough words to sort it would multiply the corpus size by the window
length, so adjacent suffixes are shuffled together. A window's *anchor* (minimizer) is the suffix inside it whose
leading words have the lowest hash. Equal windows have equal anchors, and a *segment* is a run of consecutive
windows that share an anchor.

1. Count anchors by their leading words. An anchor with a unique prefix can't be part of a repeat.
2. Key each remaining anchor by its shortest prefix whose segments fit in memory together: one word for rare
   prefixes, more for frequent ones. Hash-partition the prefixes into evenly sized groups.
3. Build each group's subtree in one task from the actual words, truncating every suffix at the end of its
   segment. The maximal repeats are the internal nodes that are at least a window deep and whose leaves aren't all
   preceded by the same word. Hashes are used only for partitioning, never for equality.
4. Salt any prefix that is still skewed at the full anchor length across several groups. Each group forwards one
   leaf per distinct window to a second tree, which is partitioned by the whole window.
5. Merge overlapping spans in each document, since a repeat longer than a segment is found in several parts.
"""

import itertools
import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphwake.llm.arrays import (
    binary_array,
    list_array,
    run_offsets,
    run_indices,
    concat_ranges,
    run_starts,
)
from graphwake.llm.frames import checkpoint_result, join_lookup, workspace
from graphwake.llm.words import (
    TokenizedTexts,
    chunk_batches,
    chunk_slices,
    ngram_hashes,
)
from graphwake.operators.joins import with_match_flag, skew_join
from graphwake.storage.scratch import Scratch

# Candidate prefix lengths in words, besides the full anchor length. A path packs a 16-bit hash of each prefix.
_PREFIX_WORDS = (1, 2, 4, 8)
_PATH_BITS = 16

_RESULT_TYPE = "text string, n_words long, n_removed long, removed array<struct<start: long, end: long>>"


def remove_repeats(
    documents: DataFrame,
    window: int = 35,
    group_words: int = 1_000_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs at another position in any document.

    Texts are split on ASCII whitespace and words are compared without normalization. All occurrences are removed,
    including the first. Every row is returned with its remaining text plus n_words, n_removed and removed (the
    maximal spans of word indices, end exclusive). Existing columns with these names are overwritten; all others are
    preserved. A text without repeats is unchanged, and a null text stays null and has no words. Texts are never
    truncated. Every row is a document regardless of its id, even a null one, so duplicate rows count as repeats of
    each other. ``group_words`` is a soft limit on the words per tree. Empty input returns no rows.
    """
    text = F.col(text_column).cast("string")
    key = F.struct(F.col(id_column).alias("id"), F.xxhash64(text).alias("version"))
    texts = documents.select(key.alias("key"), text.alias("text"))

    with workspace(documents.sparkSession) as scratch:
        with Scratch(documents.sparkSession) as plan_scratch:
            plan = scratch.store(
                _assign_groups(
                    plan_scratch.store(_compute_anchors(texts, window)),
                    window,
                    group_words,
                    plan_scratch,
                )
            )
        first_pass = scratch.store(
            _find_repeats_by_group(_extract_segments(texts.join(plan, "key")), window)
        )

        forwarded = first_pass.filter(F.col("text").isNotNull())
        num_groups = _group_count(forwarded, forwarded.count() * window, group_words)
        regrouped = forwarded.withColumns(
            {"group": F.pmod(F.xxhash64("text"), num_groups), "is_spread": F.lit(False)}
        )
        repeats = first_pass.filter(F.col("text").isNull()).union(
            _find_repeats_by_group(regrouped, window)
        )
        spans = checkpoint_result(
            repeats.groupBy("key").agg(
                F.collect_set(F.struct("start", "end")).alias("spans")
            )
        )

    joined, lookup_column = join_lookup(documents, key, spans)
    joined = joined.withColumn(
        lookup_column, _remove_spans(text, F.col(lookup_column)["spans"])
    )
    result_columns = {
        name: F.col(lookup_column)[name] for name in ("n_words", "n_removed", "removed")
    }
    return joined.withColumns(
        {text_column: F.col(lookup_column)["text"], **result_columns}
    ).drop(lookup_column)


def _compute_anchors(texts: DataFrame, window: int) -> DataFrame:
    """Return one row per segment: key, start and end word indices, and the anchor's prefix hash and path."""
    anchor_words = window // 3 + 1

    def find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches):
            words = TokenizedTexts(batch["text"])
            window_starts = concat_ranges(
                words.firsts, np.maximum(words.counts - window + 1, 0)
            )
            prefix_hashes = ngram_hashes(words.hashes, anchor_words)
            window_anchors = _sliding_argmin(prefix_hashes, window - anchor_words + 1)[
                window_starts
            ]
            segment_offsets = run_starts(window_anchors)
            anchors = window_anchors[segment_offsets]
            sizes = np.diff(segment_offsets, append=len(window_starts))

            paths = np.zeros(len(anchors), np.uint64)
            for length in _PREFIX_WORDS:
                hashes = ngram_hashes(words.hashes, min(length, anchor_words))[anchors]
                paths = paths << _PATH_BITS | hashes >> (64 - _PATH_BITS)
            doc_indices = words.owners[anchors]
            starts = window_starts[segment_offsets] - words.firsts[doc_indices]
            columns = {
                "key": batch["key"].take(doc_indices),
                "start": starts,
                "end": starts + sizes + window - 1,
            }
            yield pa.record_batch(
                columns
                | {
                    "prefix": prefix_hashes[anchors].view(np.int64),
                    "path": paths.view(np.int64),
                }
            )

    return texts.mapInArrow(
        find_anchors,
        _schema_with_key(texts, "start long, end long, prefix long, path long"),
    )


def _sliding_argmin(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return, for each position, the index of the leftmost minimum of the ``window_size`` hashes starting there."""
    minima = hashes << 32 | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        minima[:-step] = np.minimum(minima[:-step], minima[step:])
        covered += step
    return (minima & 0xFFFFFFFF).view(np.int64)


def _assign_groups(
    anchors: DataFrame, window: int, group_words: int, scratch: Scratch
) -> DataFrame:
    """Return, for each key, the segments that may contain a repeat and the group assigned to each."""
    prefix_stats = anchors.groupBy("prefix").agg(
        F.count("*").alias("anchors"),
        F.sum(F.col("end") - F.col("start")).alias("load"),
        F.min("path").alias("path"),
    )
    shared_prefixes = scratch.store(prefix_stats.filter("anchors > 1"))
    total_load = shared_prefixes.agg(F.sum("load")).first()[0] or 0
    num_groups = _group_count(anchors, total_load, group_words)
    max_load = max(total_load / num_groups, 16 * window)

    shifts = range(64 - _PATH_BITS, -1, -_PATH_BITS)
    level_hashes = F.array(
        *(
            F.xxhash64(F.lit(bits), F.shiftrightunsigned("path", bits))
            for bits in shifts
        ),
        "prefix",
    )
    nodes = shared_prefixes.select(
        "prefix", "load", F.posexplode(level_hashes).alias("level", "node")
    )
    oversized_nodes = (
        nodes.groupBy("node")
        .agg(F.sum("load").alias("load"))
        .filter(F.col("load") > max_load)
    )
    roots = (
        with_match_flag(nodes, oversized_nodes, "node", "is_full")
        .groupBy("prefix", F.ceil(F.col("load") / max_load).alias("parts"))
        .agg(F.min_by("node", F.when(~F.col("is_full"), F.col("level"))).alias("root"))
    )
    salted_prefix = F.xxhash64("prefix", F.pmod(F.xxhash64("key", "start"), "parts"))
    group = F.pmod(F.xxhash64(F.coalesce("root", salted_prefix)), num_groups)
    segment = F.struct(
        "start", "end", group.alias("group"), F.col("root").isNull().alias("is_spread")
    )
    return (
        skew_join(anchors, roots, "prefix")
        .groupBy("key")
        .agg(F.collect_set(segment).alias("stretches"))
    )


def _group_count(df: DataFrame, total_words: int, group_words: int) -> int:
    """Return a group count that balances tasks and lets a group four times the mean size fit in memory."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(math.ceil(4 * total_words / group_words), 16 * num_partitions)


def _extract_segments(planned: DataFrame) -> DataFrame:
    """Extract the text of every segment in the plan."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _cap_duplicate_rows(chunk_batches(batches)):
            words = TokenizedTexts(batch["text"])
            doc_indices = pc.list_parent_indices(batch["stretches"]).to_numpy()
            starts, ends, groups, is_salted = batch["stretches"].flatten().flatten()
            byte_starts = words.starts[
                words.firsts[doc_indices] + starts.to_numpy()
            ].tolist()
            byte_ends = words.ends[
                words.firsts[doc_indices] + ends.to_numpy() - 1
            ].tolist()
            data = words.data.tobytes()
            texts = pa.array(
                [data[start:end] for start, end in zip(byte_starts, byte_ends)],
                pa.string(),
            )
            columns = {"key": batch["key"].take(doc_indices), "start": starts}
            yield pa.record_batch(
                columns | {"group": groups, "is_spread": is_salted, "text": texts}
            )

    return planned.mapInArrow(
        extract,
        _schema_with_key(
            planned, "start long, group long, is_spread boolean, text string"
        ),
    )


def _cap_duplicate_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep at most two rows per key. Duplicates share a result, so two detect the repeat and more only add skew."""
    key_counters = defaultdict(itertools.count)
    for batch in batches:
        yield batch.filter(
            [next(key_counters[repr(key)]) < 2 for key in batch["key"].to_pylist()]
        )


def build_suffix_subtree(
    symbols: np.ndarray, suffixes: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix tree, truncated at ``depth``, for the suffixes of ``symbols`` that start at ``suffixes``.

    The tree is returned as a suffix array and an LCP array: the leaves in sorted order, as indices into
    ``suffixes``, and the length of each leaf's longest common prefix with the previous leaf. The leaves under a node
    of depth d form a maximal run in which all but the first have an LCP of at least d.
    """
    paths = sliding_window_view(symbols.astype(">u4"), depth)[suffixes]
    leaves = np.argsort(paths.view(f"V{4 * depth}").ravel())
    paths = paths.view(np.uint32)[leaves]
    mismatches = paths[1:] != paths[:-1]
    return leaves, np.concatenate(
        [[0], np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), depth)]
    )


def maximal_repeat_depths(lcp: np.ndarray, preceding_symbols: np.ndarray) -> np.ndarray:
    """Return, for each leaf of an LCP array, the depth of its deepest ancestor that is a maximal repeat, or 0.

    ``preceding_symbols`` holds the symbol before each leaf's suffix. An internal node is always right-maximal, and
    is also left-maximal if two of its leaves have different preceding symbols. The target is therefore the lowest
    common ancestor of the leaf and the nearest leaf, on either side, with a different preceding symbol.
    """
    symbol_changes = np.diff(preceding_symbols, prepend=preceding_symbols[:1]) != 0
    run_bias = np.cumsum(symbol_changes) * (lcp.max(initial=0) + 1)
    left_depths = np.minimum.accumulate(lcp - run_bias) + run_bias
    right_depths = (
        np.minimum.accumulate((np.append(lcp[1:], 0) + run_bias)[::-1])[::-1] - run_bias
    )
    return np.maximum(left_depths, right_depths)


class SegmentSuffixTree:
    """Generalized suffix tree over distinct segments, limited to suffixes of at least ``window`` words.

    Segment i has ``sizes[i]`` such suffixes, indexed from ``firsts[i]``. For each suffix, ``repeat_words`` is the
    length of the longest maximal repeat it starts with, and ``window_nodes`` is the node id of its first window. A
    segment with multiple ``copies`` is itself a maximal repeat.
    """

    def __init__(self, words: pa.ListArray, copies: np.ndarray, window: int):
        lengths = words.value_lengths().to_numpy()
        self.window = window
        self.sizes = lengths - window + 1
        self.firsts = run_offsets(self.sizes)[:-1]

        # Separate segments with unique sentinel symbols so that no match extends past the end of a segment.
        starts = 1 + run_offsets(lengths + 1)
        depth = int(lengths.max()) + 1
        symbols = len(words.values) + np.arange(starts[-1] + depth)
        symbols[concat_ranges(starts[:-1], lengths)] = (
            words.values.dictionary_encode().indices.to_numpy()
        )
        suffixes = concat_ranges(starts[:-1], self.sizes)
        leaves, lcp = build_suffix_subtree(symbols, suffixes, depth)

        self.repeat_words = np.empty_like(leaves)
        self.window_nodes = np.empty_like(leaves)
        self.window_nodes[leaves] = np.cumsum(lcp < window)
        self.repeat_words[leaves] = maximal_repeat_depths(
            lcp, symbols[suffixes[leaves] - 1]
        )
        self.repeat_words[self.firsts[copies > 1]] = lengths[copies > 1]

    def maximal_repeats(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return segment, start and end of each non-nested maximal repeat occurrence of at least ``window`` words."""
        candidates = np.flatnonzero(self.repeat_words >= self.window)
        segments = run_indices(self.sizes)[candidates]
        starts = candidates - self.firsts[segments]
        outermost = run_starts(
            np.maximum.accumulate(candidates + self.repeat_words[candidates])
        )
        return (
            segments[outermost],
            starts[outermost],
            (starts + self.repeat_words[candidates])[outermost],
        )


def _find_repeats_by_group(segments: DataFrame, window: int) -> DataFrame:
    """Build each group's subtree and return (key, start, end, text). Text is null for repeats, set for forwarded leaves."""

    def find_repeats(group: pa.Table) -> pa.Table:
        # Deduplicate segments so that each is inserted into the tree once.
        encoded = group["text"].combine_chunks().dictionary_encode()
        segment_ids = encoded.indices.to_numpy()
        words = pc.ascii_split_whitespace(encoded.dictionary)
        tree = SegmentSuffixTree(words, np.bincount(segment_ids), window)

        def to_span_table(
            rows: np.ndarray, starts: np.ndarray, ends: np.ndarray, texts: pa.Array
        ) -> pa.Table:
            keys = group["key"].take(rows)
            offsets = group["start"].to_numpy()[rows]
            return pa.table(
                {
                    "key": keys,
                    "start": offsets + starts,
                    "end": offsets + ends,
                    "text": texts,
                }
            )

        repeat_segments, starts, ends = tree.maximal_repeats()
        counts = np.bincount(repeat_segments, minlength=len(words))
        matches = concat_ranges(run_offsets(counts)[segment_ids], counts[segment_ids])
        repeats = to_span_table(
            run_indices(counts[segment_ids]),
            starts[matches],
            ends[matches],
            pa.nulls(len(matches), pa.string()),
        )

        sizes = tree.sizes[segment_ids] * group["is_spread"].to_numpy()
        rows, starts = run_indices(sizes), concat_ranges(0, sizes)
        unique_indices = np.unique(
            tree.window_nodes[tree.firsts[segment_ids[rows]] + starts],
            return_index=True,
        )[1]
        rows, starts, lengths = (
            rows[unique_indices],
            starts[unique_indices],
            np.full(len(unique_indices), window),
        )
        window_words = words.values.take(
            concat_ranges(words.offsets.to_numpy()[segment_ids[rows]] + starts, lengths)
        )
        forwarded = to_span_table(
            rows,
            starts,
            starts + window,
            pc.binary_join(list_array(window_words, lengths), " "),
        )
        return pa.concat_tables([repeats, forwarded])

    return segments.groupBy("group").applyInArrow(
        find_repeats, _schema_with_key(segments, "start long, end long, text string")
    )


def _schema_with_key(df: DataFrame, columns: str) -> str:
    return f"key {df.schema['key'].dataType.simpleString()}, {columns}"


def _remove_spans(text: Column, spans: Column) -> Column:
    def remove_in_chunks(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _remove_spans_batch(texts[chunk], span_lists[chunk])
                for chunk in chunk_slices(texts)
            ]
        )

    return F.arrow_udf(remove_in_chunks, _RESULT_TYPE).asNondeterministic()(text, spans)


def _remove_spans_batch(texts: pa.Array, spans: pa.ListArray) -> pa.StructArray:
    """Merge each text's spans and remove them along with their trailing whitespace."""
    words, doc_indices = TokenizedTexts(texts), pc.list_parent_indices(spans).to_numpy()
    span_starts, span_ends = (
        words.firsts[doc_indices] + bound.to_numpy()
        for bound in spans.flatten().flatten()
    )
    size = len(words.starts) + 1
    covered = np.flatnonzero(
        np.cumsum(
            np.bincount(span_starts, minlength=size)
            - np.bincount(span_ends, minlength=size)
        )
    )
    runs = run_starts(words.owners[covered], covered - np.arange(len(covered)))
    merged_starts = covered[runs]
    lengths = np.diff(runs, append=len(covered))
    doc_indices = words.owners[merged_starts]

    text_ends = words.text_starts[1:] - 1
    byte_starts = words.starts[merged_starts]
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[merged_starts + lengths],
        text_ends[doc_indices],
    )
    keep_mask = np.ones(len(words.data), bool)
    keep_mask[text_ends] = False
    for start, end in zip(byte_starts.tolist(), byte_ends.tolist()):
        keep_mask[start:end] = False

    def sum_per_text(values: np.ndarray | None) -> np.ndarray:
        return np.bincount(doc_indices, values, len(texts)).astype(np.int64)

    cleaned = binary_array(
        words.data[keep_mask],
        np.diff(words.text_starts) - 1 - sum_per_text(byte_ends - byte_starts),
    )
    cleaned = pc.if_else(texts.is_valid(), cleaned.view(pa.string()), None)
    starts = merged_starts - words.firsts[doc_indices]
    removed = list_array(
        pa.StructArray.from_arrays([starts, starts + lengths], ["start", "end"]),
        sum_per_text(None),
    )
    columns = {
        "text": cleaned,
        "n_words": words.counts,
        "n_removed": sum_per_text(lengths),
        "removed": removed,
    }
    return pa.record_batch(columns).to_struct_array()
