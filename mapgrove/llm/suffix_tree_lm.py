"""A word-level language model: the probabilistic suffix tree of Ron, Singer and Tishby (1996).

A text is tokenized into ASCII-lowercased words followed by one end-of-text token. A *context* is the n-gram preceding
a position, and its parent is the same n-gram without the oldest token. The tree stores the frequent contexts whose
next-token distribution diverges from their parent's, and each token is scored using its longest matching context.

Contexts and next-token counts both grow with the corpus, so they are stored in DataFrames that are built and queried by
shard, one level at a time. N-grams are keyed by 64-bit hashes. A token plus its context is the same n-gram as the next
position's context on the next level, so a single key exchange per level serves both.

An n-gram is never more frequent than the two (n-1)-grams it contains. Each level therefore requests only the candidates
not pruned by the previous level, and blocks drop tokens that no candidate covers, so each level is cheaper than the last.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, log

from mapgrove.llm.arrays import (
    HashGroups,
    sizes_to_offsets,
    from_binary_array,
    mix64,
    segment_ids,
    segment_sums,
    count_true_by_segment,
)
from mapgrove.llm.shards import (
    BLOCK_BYTES,
    COUNT_RESPONSE_SCHEMA,
    Arrays,
    build_requests,
    build_requests_with_values,
    map_blocks,
    build_count_responses,
    shard_count,
    shard_for_key,
    materialize_blocks,
    update_blocks,
    join_responses,
)
from mapgrove.llm.texts import TextBuffer, chunks
from mapgrove.operators.frames import union_all
from mapgrove.operators.scaling import materialize, materialize_with_count
from mapgrove.sources.stages import release_stages, stage_scope

_END = np.uint64(0xE0D0E0D0E0D0E0D1)

_COUNTS = "key bigint, count bigint"
_LISTED = "count bigint, context bigint, total bigint, parent bigint, parent_count bigint, parent_total bigint"
_SCORES = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)


@dataclass(frozen=True)
class SuffixTree:
    """A fitted probabilistic suffix tree.

    ``contexts`` has one row per retained ``context``, with its ``depth``, its ``parent``, and the ``total`` and distinct
    (``kinds``) counts of the tokens that followed it. ``counts`` has one DataFrame per depth, starting at the root, with
    the ``count`` of each token after each frequent context, by n-gram ``key``. Non-root levels only store counts above 1.
    """

    contexts: DataFrame
    counts: list[DataFrame]
    max_depth: int
    tokens: int
    vocabulary: int
    min_count: int


def fit_suffix_tree(
    docs: DataFrame,
    max_depth: int = 4,
    min_count: int = 8,
    penalty: float = 0.5,
    block_bytes: int = BLOCK_BYTES,
) -> SuffixTree:
    """Fit a suffix tree on the full texts of ``docs``. Null text is treated as empty, and duplicate rows all count.

    A context of up to ``max_depth`` tokens is a candidate if it occurs at least ``min_count`` times, regardless of
    corpus size. It is retained, with its ancestors, if its count times the Kullback-Leibler divergence from its parent
    exceeds ``penalty * parameters * ln(count)``; a penalty of 0.5 gives the Bayesian information criterion. Empty input
    produces a tree with only the root.
    """
    texts_df = docs.select(lit(0).alias("doc_id"), "text")
    count_dfs, level_sizes, candidate_dfs = [], [], []
    with stage_scope() as keep:
        blocks, num_tokens = materialize_blocks(
            texts_df, _pack_documents, "tokens", block_bytes
        )
        num_shards = shard_count(docs.sparkSession, num_tokens)
        for depth in range(max_depth + 1):
            counter = _NgramCounter(depth, min_count, num_tokens)
            requests_df = build_requests_with_values(
                blocks, counter.message, num_shards, "counts"
            )
            responses_df = requests_df.groupBy("shard").applyInArrow(
                _aggregate_counts, COUNT_RESPONSE_SCHEMA
            )
            blocks = update_blocks(blocks, responses_df, counter.update)
            context_counts_df = map_blocks(blocks, counter.listed, _LISTED)
            level_df, level_size = materialize_with_count(
                map_blocks(blocks, counter.counts, _COUNTS)
            )
            count_dfs.append(keep(level_df))
            level_sizes.append(level_size)
            if depth:
                candidate_dfs.append(
                    materialize(
                        _test_divergence(context_counts_df, penalty).withColumn(
                            "depth", lit(depth)
                        )
                    )
                )
        release_stages(blocks)
        retained_dfs = [
            _test_divergence(context_counts_df.limit(0), penalty).withColumn(
                "depth", lit(0)
            )
        ]
        for level_df in reversed(candidate_dfs):
            parents_df = (
                retained_dfs[-1]
                .selectExpr("parent AS context", "true AS needed")
                .distinct()
            )
            level_df = (
                level_df.join(parents_df, "context", "left")
                .where("diverges OR needed")
                .drop("needed")
            )
            retained_dfs.append(keep(materialize(level_df)))
    return SuffixTree(
        union_all(retained_dfs).drop("diverges"),
        count_dfs,
        max_depth,
        num_tokens,
        level_sizes[0],
        min_count,
    )


def score_texts(
    docs: DataFrame, tree: SuffixTree, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known`` (seen in training), ``base_score`` and ``score`` for each row.

    Both scores are log10 probabilities of the whole text. ``base_score`` uses only the root (unigram) model, with
    add-0.5 smoothing over the known tokens and one unknown token. ``score`` uses absolute discounting: each context
    subtracts 1 from every token's count and redistributes that mass according to its parent's distribution. Null or
    empty text is scored as a single end-of-text token. Null ids are preserved.
    """
    with stage_scope() as keep:
        blocks, num_tokens = materialize_blocks(
            docs, _pack_documents, "tokens", block_bytes
        )
        # The number of n-grams on any level is bounded by the number of training tokens.
        num_shards = shard_count(docs.sparkSession, max(num_tokens, tree.tokens))
        for depth, counts_df in enumerate(tree.counts):
            scorer = _BlockScorer(
                depth, tree.min_count, tree.tokens + 0.5 * (tree.vocabulary + 1)
            )
            next_contexts_df = tree.contexts.where(col("depth") == depth + 1)
            lookup = counts_df.withColumn("kinds", lit(0)).union(
                next_contexts_df.select("context", "total", "kinds")
            )
            lookup = lookup.withColumn(
                "home", shard_for_key(col("key"), num_shards)
            ).groupBy("home")
            requests_by_shard = build_requests(blocks, scorer.keys, num_shards).groupBy(
                "shard"
            )
            responses_df = requests_by_shard.cogroup(lookup).applyInArrow(
                _lookup_counts, COUNT_RESPONSE_SCHEMA
            )
            if depth < tree.max_depth:
                blocks = update_blocks(blocks, responses_df, scorer.update)
        return keep(
            materialize(join_responses(blocks, responses_df, scorer.scores, _SCORES))
        )


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all tokens and the number of tokens in each text."""
    tokens, sizes = [], []
    for rows in chunks(texts):
        words = TextBuffer.of(pc.ascii_lower(texts[rows])).words()
        tokens.append(np.insert(words.hashes(), words.bounds[1:], _END))
        sizes.append(np.diff(words.bounds) + 1)
    return np.concatenate(tokens), np.concatenate(sizes)


def _pack_documents(docs: pa.RecordBatch) -> Arrays:
    tokens, sizes = _tokenize(docs["text"])
    token_ids, vocabulary = pd.factorize(tokens)
    # Assign the smallest ids to the most frequent words, since small values compress best.
    frequency_order = np.argsort(-np.bincount(token_ids))
    return {
        "doc_ids": docs["doc_id"].fill_null(0).to_numpy().astype(np.int64),
        "lacks_id": docs["doc_id"].is_null().to_numpy(zero_copy_only=False),
        "sizes": sizes,
        "tokens": _to_byte_planes(np.argsort(frequency_order)[token_ids]),
        "vocabulary": vocabulary[frequency_order],
    }


def _to_byte_planes(values: np.ndarray) -> np.ndarray:
    """Encode non-negative integers as minimal-width rows of bytes, stored column-major for better compression."""
    planes = np.empty(
        (len(values), (int(values.max(initial=0)).bit_length() + 7) // 8),
        dtype=np.uint8,
        order="F",
    )
    for byte_idx, plane in enumerate(planes.T):
        plane[:] = np.ascontiguousarray(values, "<i8").view(np.uint8)[byte_idx::8]
    return planes


def _from_byte_planes(
    planes: np.ndarray, rows: np.ndarray | slice = slice(None)
) -> np.ndarray:
    values = np.zeros(
        len(planes) if isinstance(rows, slice) else len(rows), dtype="<i8"
    )
    for byte_idx, plane in enumerate(planes.T):
        values.view(np.uint8)[byte_idx::8] = plane[rows]
    return values


class _TokenBlock:
    """A block's unpruned tokens, with statistics from earlier levels for the n-gram ending at each token.

    An n-gram (``run``) of depth ``d`` is a token plus the ``d`` tokens before it. Root statistics are indexed by word,
    and all others by position. The block's last end-of-text token, at position -1, also serves as the delimiter before
    its first text, and is retained for as long as that is needed.
    """

    def __init__(self, arrays: Arrays) -> None:
        self.arrays = arrays
        self.words = _from_byte_planes(arrays["tokens"])

    @cached_property
    def tokens(self) -> np.ndarray:
        return self.arrays["vocabulary"][self.words]

    def runs(self, depth: int, ends: np.ndarray) -> np.ndarray:
        """Return the keys of the n-grams ending at ``ends``. The empty n-gram (depth -1) is the root and has key 0."""
        keys = self.tokens[ends] if depth >= 0 else np.zeros(len(ends), dtype=np.uint64)
        for lag in range(1, depth + 1):
            keys = mix64(keys)
            keys += self.tokens[ends - lag]
        return keys

    def noted(
        self, name: str, depth: int, ends: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        if depth:
            return _from_byte_planes(self.arrays[f"run_{name}_{depth}"], ends)
        return _from_byte_planes(self.arrays[f"word_{name}"])[self.words[ends]]

    def note(
        self, name: str, depth: int, positions: np.ndarray, values: np.ndarray
    ) -> None:
        planes = _to_byte_planes(values)
        if not depth:
            self.arrays[f"word_{name}"] = planes
            return
        dense_planes = np.zeros((planes.shape[1], len(self.words)), dtype=np.uint8)
        for dense_plane, source_plane in zip(dense_planes, planes.T, strict=True):
            dense_plane[positions] = source_plane
        self.arrays[f"run_{name}_{depth}"] = dense_planes.T

    def open_runs(self, depth: int) -> tuple[np.ndarray, HashGroups]:
        """Return the positions and grouped keys of this level's candidate n-grams. Root positions are word ids."""
        if not depth:
            return np.arange(len(self.arrays["vocabulary"])), HashGroups(
                self.arrays["vocabulary"]
            )
        positions = self.marked("open")
        return positions, HashGroups(self.runs(depth, positions))

    def marked(self, name: str) -> np.ndarray:
        return np.flatnonzero(np.unpackbits(self.arrays[name]).view(bool))

    def deepened(self, depth: int, min_count: int, listed: np.ndarray) -> Arrays:
        """Return the arrays for the next level, keeping the tokens needed by its candidates and the ``listed`` positions.

        A longer n-gram is a candidate (``open``) if its context is frequent and it could occur at least twice.
        """
        counts = self.noted("counts", depth)
        is_frequent = counts >= max(min_count, 2)
        if depth:
            # The preceding end-of-text token marks the start of a text, so contexts must not extend past it.
            is_frequent &= self.tokens != _END
        is_candidate = np.roll(is_frequent, 1) & (counts > 1)
        is_emitted = np.zeros(
            len(self.words if depth else self.arrays["vocabulary"]), dtype=bool
        )
        is_emitted[listed] = True
        if not depth:
            return self.arrays | {
                "open": np.packbits(is_candidate),
                "listed": np.packbits(is_emitted),
            }
        keep_mask = is_emitted | is_candidate | np.roll(is_candidate, -1)
        for _ in range(depth):
            keep_mask |= np.roll(keep_mask, -1)
        return self._only(keep_mask) | {
            "open": np.packbits(is_candidate[keep_mask]),
            "listed": np.packbits(is_emitted[keep_mask]),
        }

    def _only(self, keep_mask: np.ndarray) -> Arrays:
        """Return the arrays filtered to the tokens in ``keep_mask``, dropping unused words from the vocabulary."""
        positions = np.flatnonzero(keep_mask)
        word_ids = self.words[positions]
        is_used = np.zeros(len(self.arrays["vocabulary"]), dtype=bool)
        is_used[word_ids] = True
        rows_by_prefix = {"run": positions, "word": np.flatnonzero(is_used)}
        stats = {
            name: planes.T.take(rows_by_prefix[prefix], axis=1).T
            for name, planes in self.arrays.items()
            if (prefix := name.partition("_")[0]) in rows_by_prefix
        }
        return {
            **self.arrays,
            **stats,
            "sizes": count_true_by_segment(
                keep_mask, sizes_to_offsets(self.arrays["sizes"])
            ),
            "tokens": _to_byte_planes((np.cumsum(is_used) - 1)[word_ids]),
            "vocabulary": self.arrays["vocabulary"][is_used],
        }


@dataclass(frozen=True)
class _NgramCounter:
    """Per-block steps for counting the tokens after frequent contexts at one depth. ``total`` is the corpus token count."""

    depth: int
    min_count: int
    total: int

    def message(self, arrays: Arrays) -> Arrays:
        block = _TokenBlock(arrays)
        _, ngrams = block.open_runs(self.depth)
        counts = ngrams.sizes if self.depth else ngrams.pick(np.bincount(block.words))
        return {"keys": ngrams.keys, "counts": counts.astype(np.int32)}

    def update(self, arrays: Arrays, responses: np.ndarray) -> Arrays:
        block = _TokenBlock(arrays)
        positions, ngrams = block.open_runs(self.depth)
        counts = responses >> 1
        is_owner = (responses & 1) > 0
        block.note("counts", self.depth, positions, ngrams.spread(counts))
        is_emitted = is_owner & (counts > 1) if self.depth else is_owner
        return block.deepened(
            self.depth, self.min_count, ngrams.pick(positions)[is_emitted]
        )

    def counts(self, arrays: Arrays) -> pa.RecordBatch:
        """Return the counts that this block is responsible for emitting, by n-gram key."""
        block = _TokenBlock(arrays)
        positions = block.marked("listed")
        if self.depth:
            keys = block.runs(self.depth, positions)
            counts = block.noted("counts", self.depth, positions)
        else:
            keys = arrays["vocabulary"][positions]
            counts = _from_byte_planes(arrays["word_counts"], positions)
        return pa.record_batch({"key": keys.view(np.int64), "count": counts})

    def listed(self, arrays: Arrays) -> pa.RecordBatch:
        """Return the emitted counts by context, with each token's count in the parent context. Non-root levels only."""
        block, depth = _TokenBlock(arrays), self.depth
        positions = block.marked("listed")
        return pa.record_batch(
            {
                "count": block.noted("counts", depth, positions),
                "context": block.runs(depth - 1, positions - 1).view(np.int64),
                "total": block.noted("counts", depth - 1, positions - 1),
                "parent": block.runs(depth - 2, positions - 1).view(np.int64),
                "parent_count": block.noted("counts", depth - 1, positions),
                "parent_total": (
                    block.noted("counts", depth - 2, positions - 1)
                    if depth > 1
                    else np.full_like(positions, self.total)
                ),
            }
        )


def _aggregate_counts(asked: pa.Table) -> pa.Table:
    """Return twice the global count of each requested key, with the low bit set for the one block that will emit it."""
    keys, offsets = from_binary_array(asked["keys"], np.uint64)
    key_groups = HashGroups(keys)
    responses = key_groups.spread(
        2
        * key_groups.reduce(
            np.add, from_binary_array(asked["counts"], np.int32)[0].astype(np.int64)
        )
    )
    # Each shard prefers a different block as the owner of shared keys, to avoid skew in the emitted rows.
    rotation = int(
        mix64(np.array([asked["shard"][0].as_py()], dtype=np.uint64))[0]
    ) % len(keys)
    responses[
        (
            key_groups.reduce(np.minimum, np.roll(np.arange(len(keys)), rotation))
            + rotation
        )
        % len(keys)
    ] += 1
    return build_count_responses(asked, offsets, responses)


def _test_divergence(listed: DataFrame, penalty: float) -> DataFrame:
    """Return ``parent``, ``total``, ``kinds`` and whether it ``diverges`` from its parent for each ``context``.

    The two distributions are compared over the context's tokens in ``listed``, which are its parameters, plus one bucket
    for all other tokens. A context with no such tokens has no row: neither it nor its descendants diverge.
    """

    def weighted_log_ratio(count: Column, parent_count: Column) -> Column:
        return count * log(greatest(count, lit(1)) / greatest(parent_count, lit(1)))

    total = col("total")
    parent_total = col("parent_total")
    num_params = F.count("*")
    remainder = total - F.sum("count")
    parent_remainder = parent_total - F.sum("parent_count")
    log_ratio_sum = F.sum(
        weighted_log_ratio(col("count"), col("parent_count"))
    ) + weighted_log_ratio(remainder, parent_remainder)
    diverges = log_ratio_sum - weighted_log_ratio(
        total, parent_total
    ) > penalty * num_params * log(total)
    by_context = listed.groupBy("context", "parent", "total", "parent_total")
    return by_context.agg(
        (num_params + remainder).alias("kinds"), diverges.alias("diverges")
    ).drop("parent_total")


def _lookup_counts(asked: pa.Table, known: pa.Table) -> pa.Table:
    """Return two values per requested key: its count and its ``kinds``, which is 0 unless it is a retained context."""
    keys, offsets = from_binary_array(asked["keys"], np.uint64)
    key_groups = HashGroups(known["key"].to_numpy().view(np.uint64))
    match_idx = pd.Index(key_groups.keys).get_indexer(keys)
    lookup_columns = [
        np.append(key_groups.reduce(np.maximum, known[name].to_numpy()), 0)
        for name in ("count", "kinds")
    ]
    return build_count_responses(
        asked,
        2 * offsets,
        np.column_stack(lookup_columns).take(match_idx, axis=0).ravel(),
    )


@dataclass(frozen=True)
class _BlockScorer:
    """Per-block steps for scoring at one depth. ``root_total`` includes the mass added by smoothing.

    A retained context scales its parent's probability for every token by the backoff weight ``kinds / total``, and by
    an additional factor for tokens with a stored count. Each level adds its log factors to the document scores.
    """

    depth: int
    min_count: int
    root_total: float

    def keys(self, arrays: Arrays) -> np.ndarray:
        return _TokenBlock(arrays).open_runs(self.depth)[1].keys

    def update(self, arrays: Arrays, responses: np.ndarray) -> Arrays:
        return self._scored(arrays, responses).deepened(
            self.depth, self.min_count, np.zeros(0, dtype=np.intp)
        )

    def scores(self, arrays: Arrays, responses: np.ndarray) -> pa.Table:
        arrays = self._scored(arrays, responses).arrays
        totals = {
            name: arrays[name]
            for name in ("n_tokens", "n_known", "base_score", "score")
        }
        return pa.table(
            {"doc_id": pa.array(arrays["doc_ids"], mask=arrays["lacks_id"]), **totals}
        )

    def _scored(self, arrays: Arrays, responses: np.ndarray) -> _TokenBlock:
        block = _TokenBlock(arrays)
        offsets = sizes_to_offsets(arrays["sizes"])
        positions, ngrams = block.open_runs(self.depth)
        counts = ngrams.spread(responses[::2])
        distinct_counts = ngrams.spread(responses[1::2])
        del ngrams
        block.note("counts", self.depth, positions, counts)
        block.note("kinds", self.depth, positions, distinct_counts)
        retained_idx = np.flatnonzero(distinct_counts)
        log_factors = np.zeros(len(positions))
        log_factors[retained_idx] = np.log10(
            distinct_counts[retained_idx] / counts[retained_idx]
        )
        if self.depth:
            stored_idx = np.flatnonzero(
                (counts > 1) & (block.noted("kinds", self.depth - 1, positions - 1) > 0)
            )
            log_factors[stored_idx] += np.log10(
                1
                + (counts[stored_idx] - 1)
                / self._shared_mass(block, positions[stored_idx])
            )
            doc_idx = segment_ids(positions.searchsorted(offsets))
            arrays["score"] = arrays["score"] + np.bincount(
                doc_idx, log_factors, len(offsets) - 1
            )
        else:
            arrays["n_tokens"], arrays["n_known"] = arrays["sizes"], segment_sums(
                (counts > 0)[block.words], offsets
            )
            arrays["base_score"] = np.add.reduceat(
                np.log10((counts + 0.5) / self.root_total)[block.words], offsets[:-1]
            )
            # A text's own end-of-text token substitutes for the preceding one, which is its first token's context.
            arrays["score"] = arrays["base_score"] + np.add.reduceat(
                log_factors[block.words], offsets[:-1]
            )
        return block

    def _shared_mass(self, block: _TokenBlock, at: np.ndarray) -> np.ndarray:
        """Return the backoff mass that each token in ``at`` receives from its retained context at this depth."""
        backoff_mass = (
            block.noted("kinds", 0, at - 1)
            * (block.noted("counts", 0, at) + 0.5)
            / self.root_total
        )
        for depth in range(1, self.depth):
            probability = (
                block.noted("counts", depth, at) - 1 + backoff_mass
            ) / block.noted("counts", depth - 1, at - 1)
            backoff_mass = block.noted("kinds", depth, at - 1) * probability
        return backoff_mass
