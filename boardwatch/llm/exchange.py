"""Exchange clustering (Kneser and Ney, 1993) of a corpus vocabulary for a class bigram model.

Each word is reassigned to the class that most increases the likelihood of the bigram counts. As in
Uszkoreit and Brants (2008), words are partitioned into blocks that are processed in parallel, and
only half of the words may move in each pass, so updates from different blocks rarely conflict. A
class's fraction of the vocabulary is used as its prior probability. Without the prior, a word seen
once would overfit to its two neighbours, and the model would do worse on unseen text than a unigram
model. Initial class sizes are arbitrary, so in a word's first pass the log prior is divided by the
word's count.

Word bigrams are counted once, in *shards* of bounded text size. The *members* table stores the
class assignments of the words in each (shard, block) pair. In each pass, every shard is joined with
its members to count (word, neighbour class) pairs, then every block aggregates these counts and
reassigns its words. No process holds the full vocabulary or all neighbours of a frequent word.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardwatch.llm.arrays import lengths_to_offsets, iter_chunk_slices, unpack
from boardwatch.llm.documents import sanitize_text
from boardwatch.llm.hashing import PrefixHashes, mix64
from boardwatch.llm.workspace import Workspace

_SHARD_BYTES = 8 << 20
_MIN_BLOCKS = 16
_BLOCK_WORDS = 100_000
_BLOCK_TOKENS = 2_000_000
_STEP_WORDS = 1024
_STEPS = 64
_MEMBERS_SCHEMA = (
    "shard long, block long, places binary, classes binary, sizes array<long>"
)
_WHOLE_BLOCK_SHARD_ID = -1


def cluster(
    docs: DataFrame,
    tokenize: Callable[[pa.Array], pa.Array],
    vocabulary: DataFrame,
    seeds: list[str],
    num_classes: int,
    num_passes: int,
    workspace: Workspace,
) -> tuple[DataFrame, np.ndarray]:
    """Cluster words and return (word, count, class) rows and class bigram counts for the best pass.

    ``vocabulary`` must be the ``word_counts`` of ``docs`` using ``tokenize``. Each of the ``seeds``
    starts in its own class, and all other words start in the last class. The first seed must end
    every text, and class 0 is reserved for it. The returned DataFrame reads from ``workspace``.
    """
    num_words, num_tokens = vocabulary.agg(F.count("*"), F.sum("count")).first()
    num_blocks = max(
        _MIN_BLOCKS, num_words // _BLOCK_WORDS, (num_tokens or 0) // _BLOCK_TOKENS
    )
    shard_counts = workspace.store(_build_shards(docs, tokenize, num_blocks))
    shards = shard_counts.select("shard", "bigrams")
    num_partitions = max(docs.sparkSession.sparkContext.defaultParallelism, num_blocks)
    initial_members = workspace.store(
        _initialize_members(shard_counts, seeds, num_classes).coalesce(num_partitions)
    )
    members = initial_members.drop("words")
    results = []
    for pass_index in range(num_passes + 1):
        parity = pass_index % 2 if pass_index < num_passes else None
        with Workspace(docs.sparkSession, "exchange-pass") as scratch:
            contexts = scratch.store(
                _count_contexts(shards, members, num_classes, parity).coalesce(
                    num_partitions
                )
            )
            transitions = _sum_arrays(
                contexts, "transitions", num_classes**2
            ).reshape(num_classes, num_classes)
            class_sizes = _sum_arrays(members, "sizes", num_classes)
            results.append(
                (
                    class_log_likelihood(transitions) + _x_log_x(class_sizes).sum(),
                    members,
                    transitions,
                )
            )
            if parity is not None:
                updated_members = _run_exchange_pass(
                    contexts, transitions, class_sizes, pass_index
                )
                members = workspace.store(updated_members.coalesce(num_partitions))
    _, members, transitions = max(results, key=lambda result: result[0])
    return _build_word_classes(initial_members, members), transitions


def class_log_likelihood(transitions: np.ndarray) -> float:
    """Return the class-dependent part of the training log-likelihood."""
    marginal_terms = _x_log_x(transitions.sum(axis=0)) + _x_log_x(
        transitions.sum(axis=1)
    )
    return float(_x_log_x(transitions).sum() - marginal_terms.sum())


def exchange_words(
    contexts: np.ndarray,
    assignments: np.ndarray,
    transitions: np.ndarray,
    class_sizes: np.ndarray | None = None,
    is_first_pass: bool = False,
) -> np.ndarray:
    """Return the best class for each word, holding all other assignments fixed.

    Each row of ``contexts`` holds the per-class counts of other words preceding the word, then of
    those following it, and finally how often the word follows itself. ``class_sizes``, the number
    of words per class, defines the optional prior.

    Updates ``transitions`` and ``class_sizes`` in place. The update assumes that a word's
    neighbours keep their classes, so each pass ends with an exact recount.
    """
    num_classes = len(transitions)
    gains = _likelihood_gains(contexts, assignments, transitions)
    if class_sizes is not None:
        prior = np.tile(_x_log_x_delta(class_sizes, 1), (len(assignments), 1))
        prior[np.arange(len(assignments)), assignments] = _x_log_x_delta(
            class_sizes[assignments] - 1, 1
        )
        gains += (
            prior / contexts[:, num_classes:].sum(axis=1, keepdims=True)
            if is_first_pass
            else prior
        )
    best_classes = 1 + gains[:, 1:].argmax(axis=1)
    changed = best_classes != assignments
    membership_delta = (
        np.eye(num_classes)[best_classes[changed]]
        - np.eye(num_classes)[assignments[changed]]
    ).T
    if class_sizes is not None:
        class_sizes += membership_delta.sum(axis=1)
    count_delta = membership_delta @ contexts[changed]
    transitions += (
        count_delta[:, :num_classes].T
        + count_delta[:, num_classes:-1]
        + np.diag(count_delta[:, -1])
    )
    return best_classes


def _likelihood_gains(
    contexts: np.ndarray, assignments: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Return the log-likelihood gain of adding each word to each class, once removed from its own."""
    num_classes = len(transitions)
    all_rows = np.arange(len(contexts))
    diagonal = transitions.diagonal()
    preceding = contexts[:, :num_classes]
    following = contexts[:, num_classes:-1]
    self_counts = contexts[:, -1]
    stacked_transitions = np.vstack((transitions, transitions.T))
    is_nonzero = contexts[:, :-1] > 0
    word_idx, context_idx = np.divmod(np.flatnonzero(is_nonzero), 2 * num_classes)
    counts = contexts[word_idx, context_idx]

    # Most words share a few small counts, so compute logarithms once per distinct (count, context).
    keys, inverse = np.unique(
        counts.astype(np.int64) * 2 * num_classes + context_idx, return_inverse=True
    )
    unique_gains = _x_log_x_delta(
        stacked_transitions[keys % (2 * num_classes)],
        (keys // (2 * num_classes))[:, None],
    )
    lengths = np.bincount(word_idx, minlength=len(all_rows))
    starts = lengths_to_offsets(lengths)
    gains = np.zeros((len(all_rows), num_classes))
    for position in range(lengths.max()):
        rows = np.flatnonzero(lengths > position)
        gains[rows] += unique_gains[inverse[starts[rows] + position]]
    current_gains = _x_log_x_delta(
        stacked_transitions[context_idx, assignments[word_idx]] - counts, counts
    )
    gains[all_rows, assignments] = np.bincount(word_idx, current_gains, len(all_rows))

    for neighbour_counts, marginal in (
        (following, transitions.sum(axis=1)),
        (preceding, transitions.sum(axis=0)),
    ):
        totals = neighbour_counts.sum(axis=1) + self_counts
        unique_totals, inverse = np.unique(totals, return_inverse=True)
        losses = _x_log_x_delta(marginal, unique_totals[:, None])[inverse]
        losses[all_rows, assignments] = _x_log_x_delta(
            marginal[assignments] - totals, totals
        )
        gains -= losses

    # Correct for overlapping updates where the rows and columns of the old and new class intersect.
    has_overlap = (
        is_nonzero[:, :num_classes]
        | is_nonzero[:, num_classes:]
        | (self_counts > 0)[:, None]
    )
    word_idx, new_class = np.divmod(np.flatnonzero(has_overlap), num_classes)
    old_class = assignments[word_idx]
    incoming = preceding[word_idx, new_class]
    outgoing = following[word_idx, new_class]
    joint_gain, *separate_gains = (
        _x_log_x_delta(diagonal[new_class] - (new_class == old_class) * added, added)
        for added in (incoming + outgoing + self_counts[word_idx], incoming, outgoing)
    )
    correction = joint_gain - sum(separate_gains)
    for base, removed, added in (
        (transitions[new_class, old_class], incoming, following[word_idx, old_class]),
        (transitions[old_class, new_class], outgoing, preceding[word_idx, old_class]),
    ):
        idx = np.flatnonzero((new_class != old_class) & (removed > 0) & (added > 0))
        correction[idx] += _x_log_x_delta(
            base[idx] - removed[idx], added[idx]
        ) - _x_log_x_delta(base[idx], added[idx])
    gains[word_idx, new_class] += correction
    return gains


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def _x_log_x_delta(counts: np.ndarray, increment: np.ndarray | int) -> np.ndarray:
    return _x_log_x(counts + increment) - _x_log_x(counts)


def _pack_byte_shuffled(*columns: np.ndarray) -> bytes:
    """Compress columns as 32-bit integers, byte-shuffled for a much better compression ratio."""
    byte_planes = (
        np.concatenate(columns).astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()
    )
    return len(byte_planes).to_bytes(8, "little") + pa.compress(
        byte_planes, "zstd", asbytes=True
    )


def _numbers(packed: pa.Scalar) -> np.ndarray:
    data = packed.as_py()
    byte_planes = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd")
    byte_planes = np.frombuffer(byte_planes, np.uint8).reshape(4, -1)
    return np.stack(tuple(byte_planes), axis=1).view("<u4").ravel().astype(np.int64)


def _serialize_words(words: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(use_threads=False)
    options.compression = "zstd"
    with pa.ipc.new_stream(sink, words.schema, options=options) as writer:
        writer.write_table(words)
    return sink.getvalue().to_pybytes()


def _words(packed: pa.Scalar) -> pa.Table:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(packed.as_py(), options=options).read_all()


def _build_shards(
    docs: DataFrame, tokenize: Callable[[pa.Array], pa.Array], num_blocks: int
) -> DataFrame:
    """Return one row per shard, with (word, count) tables by block and bigrams indexed in that order."""

    def build_shard(texts: pa.Array) -> pa.RecordBatch:
        encoded = pc.dictionary_encode(tokenize(texts))
        hashes = PrefixHashes()
        data, offsets = unpack(encoded.dictionary)
        hashes.load(data)
        block_ids = (
            mix64(hashes.of(offsets[:-1], np.diff(offsets))) % num_blocks
        ).astype(np.int64)
        order = block_ids.argsort()
        token_ids = order.argsort()[encoded.indices.to_numpy()]
        # Every text ends with the boundary token, so it also precedes each text's first word.
        pairs, counts = np.unique(
            np.roll(token_ids, 1) * len(order) + token_ids, return_counts=True
        )
        words = pa.table(
            {"word": encoded.dictionary.take(order), "count": np.bincount(token_ids)}
        )
        unique_blocks, block_sizes = np.unique(block_ids, return_counts=True)
        parts = [
            {
                "block": block_id,
                "words": _serialize_words(words.take(np.arange(start, stop))),
            }
            for block_id, (start, stop) in zip(
                unique_blocks.tolist(), pairwise(lengths_to_offsets(block_sizes))
            )
        ]
        bigrams = _pack_byte_shuffled(*np.divmod(pairs, len(order)), counts)
        return pa.record_batch({"bigrams": [bigrams], "parts": [parts]})

    def iter_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"], _SHARD_BYTES):
                yield build_shard(batch["text"][chunk])

    schema = "bigrams binary, parts array<struct<block:long,words:binary>>"
    shards = docs.select(sanitize_text().alias("text")).mapInArrow(iter_shards, schema)
    return shards.withColumn("shard", F.monotonically_increasing_id())


def _build_members(
    parts: pa.Table, word_indices: list[np.ndarray], assignments: np.ndarray
) -> pa.Table:
    """Return a block's word indices and classes: one row per shard, then one for the whole block."""
    word_indices = [*word_indices, np.arange(len(assignments))]
    return pa.table(
        {
            "shard": [*parts["shard"].to_pylist(), _WHOLE_BLOCK_SHARD_ID],
            "block": [parts["block"][0].as_py()] * len(word_indices),
            "places": [_pack_byte_shuffled(indices) for indices in word_indices],
            "classes": [
                _pack_byte_shuffled(assignments[indices]) for indices in word_indices
            ],
            "sizes": [None] * len(parts) + [np.bincount(assignments)],
        }
    )


def _initialize_members(
    shards: DataFrame, seeds: list[str], num_classes: int
) -> DataFrame:
    """Index each block's words by descending frequency and assign their initial classes.

    The whole-block row also stores the block's vocabulary.
    """

    def initialize_block(parts: pa.Table) -> pa.Table:
        shard_tables = [_words(part) for part in parts["words"]]
        combined = pa.concat_tables(shard_tables)
        words = combined.group_by("word", use_threads=False).aggregate(
            [("count", "sum")]
        )
        words = pa.table({"word": words["word"], "count": words["count_sum"]})
        words = words.sort_by(
            [("count", "descending"), ("word", "ascending")]
        ).combine_chunks()
        word_indices = pc.index_in(combined["word"], words["word"]).to_numpy()
        word_indices = np.split(
            word_indices,
            np.cumsum([len(table) for table in shard_tables[:-1]], dtype=np.int64),
        )
        assignments = pc.index_in(
            words["word"], pa.array(seeds[:num_classes])
        ).fill_null(num_classes - 1)
        words_column = pa.array([None] * len(parts) + [_serialize_words(words)])
        return _build_members(
            parts, word_indices, assignments.to_numpy()
        ).append_column("words", words_column)

    parts = shards.select("shard", F.inline("parts"))
    return parts.groupBy("block").applyInArrow(
        initialize_block, f"{_MEMBERS_SCHEMA}, words binary"
    )


def _count_contexts(
    shards: DataFrame, members: DataFrame, num_classes: int, parity: int | None
) -> DataFrame:
    """Add context counts to ``members`` for the words whose index has the given ``parity``.

    The first row of each shard also holds the shard's class bigram counts.
    """
    width = 2 * num_classes + 1

    def count_shard_contexts(shard: pa.Table, parts: pa.Table) -> pa.Table:
        first, second, counts = _numbers(shard["bigrams"][0]).reshape(3, -1)
        parts = parts.sort_by("block")
        word_indices = [_numbers(part) for part in parts["places"]]
        offsets = lengths_to_offsets([len(indices) for indices in word_indices]) * width
        assignments = np.concatenate([_numbers(part) for part in parts["classes"]])
        left_class = assignments[first]
        right_class = assignments[second]
        transitions = np.bincount(
            left_class * num_classes + right_class, counts, num_classes**2
        )

        is_active = np.concatenate(word_indices) % 2 == parity
        is_self = first == second
        preceding = (second * width + left_class) << 32 | counts
        following = (
            first * width + num_classes + np.where(is_self, num_classes, right_class)
        ) << 32 | counts
        entries = np.sort(
            np.concatenate(
                (preceding[is_active[second] & ~is_self], following[is_active[first]])
            )
        )
        starts = np.flatnonzero(np.diff(entries >> 32, prepend=-1))
        cells = entries[starts] >> 32
        sums = np.add.reduceat(entries & 0xFFFFFFFF, starts)
        contexts = [
            _pack_byte_shuffled(
                np.diff(cells[start:stop], prepend=offset), sums[start:stop]
            )
            for offset, (start, stop) in zip(
                offsets, pairwise(np.searchsorted(cells, offsets))
            )
        ]
        transitions_column = pa.array([transitions] + [None] * (len(parts) - 1))
        return parts.append_column("contexts", [contexts]).append_column(
            "transitions", transitions_column
        )

    members = members.filter(F.col("shard") != _WHOLE_BLOCK_SHARD_ID)
    cogrouped = shards.groupBy("shard").cogroup(members.groupBy("shard"))
    return cogrouped.applyInArrow(
        count_shard_contexts,
        f"{_MEMBERS_SCHEMA}, contexts binary, transitions array<double>",
    )


def _sum_arrays(df: DataFrame, column: str, length: int) -> np.ndarray:
    """Return the element-wise sum of an array column."""
    totals = np.zeros(length)
    elements = df.select(F.posexplode(column)).filter("col > 0")
    for position, count in elements.groupBy("pos").sum("col").coalesce(1).collect():
        totals[position] = count
    return totals


def _run_exchange_pass(
    contexts: DataFrame,
    transitions: np.ndarray,
    class_sizes: np.ndarray,
    pass_index: int,
) -> DataFrame:
    width = 2 * len(transitions) + 1
    parity = pass_index % 2
    is_first_pass = pass_index < 2

    def reassign_block(parts: pa.Table) -> pa.Table:
        word_indices = [_numbers(part) for part in parts["places"]]
        assignments = np.zeros(
            1 + max(indices.max() for indices in word_indices), np.int64
        )
        active_classes = assignments[parity::2]
        local_counts = transitions.copy()
        local_sizes = class_sizes.copy()
        totals = np.zeros((len(active_classes), width))
        for indices, packed_classes, packed_contexts in zip(
            word_indices, parts["classes"], parts["contexts"]
        ):
            assignments[indices] = _numbers(packed_classes)
            deltas, sums = _numbers(packed_contexts).reshape(2, -1)
            word_idx, context_idx = np.divmod(deltas.cumsum(), width)
            totals[indices[word_idx] // 2, context_idx] += sums
        movable_rows = np.flatnonzero(active_classes)
        for step in _steps(totals.sum(axis=1)[movable_rows]):
            rows = movable_rows[step]
            active_classes[rows] = exchange_words(
                totals[rows],
                active_classes[rows],
                local_counts,
                local_sizes,
                is_first_pass,
            )
        return _build_members(parts, word_indices, assignments)

    return (
        contexts.drop("transitions")
        .groupBy("block")
        .applyInArrow(reassign_block, _MEMBERS_SCHEMA)
    )


def _steps(weights: np.ndarray) -> Iterator[slice]:
    """Yield slices of words to reassign together, batching low weights and isolating high ones."""
    offsets = lengths_to_offsets(weights.astype(np.int64))
    start = 0
    while start < len(weights):
        budget_stop = (
            int(
                np.searchsorted(
                    offsets, offsets[start] + offsets[-1] // _STEPS, "right"
                )
            )
            - 1
        )
        stop = min(max(budget_stop, start + 1), start + _STEP_WORDS)
        yield slice(start, stop)
        start = stop


def _build_word_classes(initial_members: DataFrame, members: DataFrame) -> DataFrame:
    def decode_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, classes in zip(batch["words"], batch["classes"]):
                yield from _words(words).append_column(
                    "class", [_numbers(classes)]
                ).to_batches()

    is_whole_block = F.col("shard") == _WHOLE_BLOCK_SHARD_ID
    words = initial_members.filter(is_whole_block).select("block", "words")
    blocks = words.join(
        members.filter(is_whole_block).select("block", "classes"), "block"
    )
    return blocks.mapInArrow(decode_blocks, "word string, count long, class long")
