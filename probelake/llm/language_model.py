"""Document scoring with a hierarchical Pitman-Yor bigram language model (Teh, ACL 2006).

In Chinese restaurant process terms, each context word has a restaurant whose customers are the
words that follow it. Each of its tables contributes one customer to the shared root restaurant,
whose base distribution is uniform over the vocabulary plus one unknown word.

The model is neither pruned nor broadcast. Work is split across three kinds of logical partition:

- blocks: the tokens of several megabytes of text;
- bigram shards: `(context, word)` pairs, hash-partitioned on both to avoid frequent-word skew;
- word shards: hash-partitioned words, with their counts as a context and in the root.

Partitions exchange packets through Spark's shuffle. Each Gibbs sweep resamples the bigram shards
and then the root. As is usual in distributed samplers, all table counts of a level are sampled in
parallel, each conditioned on the other counts from the previous sweep.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from probelake.llm.arrays import (
    Batches,
    encode_by_frequency,
    sizes_to_offsets,
    split_words,
    sum_by,
    rebatch_by_text_size,
)
from probelake.llm.exchange import (
    PACKET_SCHEMA,
    PartitionPackets,
    Packet,
    StoredPackets,
    exchange_packets,
    map_packets,
    apply_per_partition,
    packets_to_batch,
)
from probelake.llm.frames import select_texts
from probelake.llm.packets import pack
from probelake.llm.routing import Router
from probelake.llm.seating import sample_tables
from probelake.workspace import bind_to_session, create_isolated_session

MIN_SHARDS = 48

# Each step's output is materialized, so its shuffle files can be deleted immediately.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_SCORES_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
    "base_score double, score double"
)

# Code of the end-of-text token within a block. It is also the context of each text's first word.
_END = 0


@dataclass(frozen=True)
class PitmanYor:
    """Pitman-Yor hyperparameters and Gibbs sampler settings.

    The chain runs `burn_in` sweeps and then `samples` more, whose predictions are averaged.
    """

    discount: float = 0.85
    strength: float = 10.0
    root_discount: float = 0.7
    root_strength: float = 10.0
    burn_in: int = 2
    samples: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.discount < 1 and 0 < self.root_discount < 1):
            raise ValueError("discounts must lie between 0 and 1")
        if (
            min(self.strength, self.root_strength) <= 0
            or self.samples < 1
            or self.burn_in < 0
        ):
            raise ValueError(
                "strengths and samples must be positive, and burn_in not negative"
            )


class RootCounts(NamedTuple):
    """Totals for the training corpus and for the root restaurant after a sweep."""

    tokens: int
    words: int
    customers: int
    tables: int

    def predict(
        self, model: PitmanYor, customers: np.ndarray, tables: np.ndarray
    ) -> np.ndarray:
        """Return each word's root probability, given its customer and table counts."""
        base_mass = (model.root_strength + model.root_discount * self.tables) / (
            self.words + 1
        )
        discounted_counts = customers - model.root_discount * tables
        return (discounted_counts + base_mass) / (model.root_strength + self.customers)


def score_documents(
    documents: DataFrame,
    held_out: Column,
    model: PitmanYor = PitmanYor(),
    smoothing: float = 0.1,
    block_bytes: int = 16 << 20,
    max_fan_out: int = 256,
) -> DataFrame:
    """Train on the rows that are not `held_out`, such as a trusted corpus, and score every row.

    Text is split on ASCII whitespace, with A-Z lowercased and one end token appended. Words are
    identified by a 64-bit hash. In addition to `doc_id` and `held_out`, the output contains:

    - `n_tokens`, `n_known`: the row's token count, and how many of its tokens occur in training.
    - `train_tokens`: the total number of training tokens.
    - `base_score`: the log10 probability under a unigram model with additive `smoothing`.
    - `score`, `perplexity`: the log10 probability under the model, and the per-token perplexity.

    Null or empty text yields only the end token. A null `held_out` is treated as true. Duplicate
    rows and null IDs are kept in both training and output. With no training rows, all scores are 0.
    Empty input returns no rows, and other columns are ignored. Results are deterministic.

    Each task needs about 20 times `block_bytes` of memory, regardless of corpus size, and writes
    to at most about `max_fan_out` other partitions.
    """
    spark = documents.sparkSession
    texts_df = select_texts(
        documents, F.coalesce(held_out, F.lit(True)).alias("held_out")
    )
    texts_df = bind_to_session(
        texts_df, create_isolated_session(spark, _SHUFFLE_CLEANUP_CONF)
    )
    tokenized = StoredPackets(
        texts_df.mapInArrow(partial(_tokenize, block_bytes), PACKET_SCHEMA)
    )
    blocks_df, (block_count, text_bytes) = tokenized.of("tokens"), tokenized.totals(
        "tokens", 2
    )
    num_shards = max(MIN_SHARDS, math.ceil(text_bytes / block_bytes))
    router = Router(max(num_shards, block_count), max_fan_out, shared={"pairs": 2})
    steps = _Steps(model, num_shards, router)

    def route(stored: StoredPackets, kind: str) -> DataFrame:
        return router.arrived(stored.of(kind), kind)

    counts_df = router.arrived(map_packets(blocks_df, steps.send_pairs), "pairs")
    bigram_state = bigrams = StoredPackets(
        exchange_packets([counts_df], steps.count_pairs)
    )
    partial_counts = [route(bigrams, "lone"), route(bigrams, "seated")]
    root_state = words = StoredPackets(
        exchange_packets(partial_counts, steps.count_words)
    )
    bigrams.discard("lone", "seated")
    totals = RootCounts(*root_state.totals("root", len(RootCounts._fields)))

    bigram_samples = []
    word_samples = []
    root_samples = []
    for sweep in range(model.burn_in + model.samples):
        inputs = [
            bigrams.of("dishes"),
            bigram_state.of("tables"),
            route(root_state, "parents"),
        ]
        bigram_state = StoredPackets(
            exchange_packets(inputs, partial(steps.reseat_pairs, sweep, totals))
        )
        root_state.discard("parents")
        inputs = [
            words.of("words"),
            root_state.of("root"),
            route(bigram_state, "seated"),
        ]
        root_state = StoredPackets(
            exchange_packets(inputs, partial(steps.reseat_root, sweep, totals))
        )
        bigram_state.discard("seated")
        totals = RootCounts(*root_state.totals("root", len(RootCounts._fields)))
        if sweep >= model.burn_in:
            bigram_samples.append(bigram_state.of("tables"))
            word_samples.append(root_state.of("root"))
            root_samples.append(totals)

    requests_df = router.arrived(map_packets(blocks_df, steps.ask_words), "asked")
    bigram_stats_df = exchange_packets(
        [bigrams.of("dishes", "askers"), *bigram_samples], steps.answer_pairs
    )
    word_stats_df = exchange_packets(
        [words.of("words"), requests_df, *word_samples], steps.answer_words
    )
    responses = [
        router.arrived(bigram_stats_df, "pair-answers"),
        router.arrived(word_stats_df, "word-answers"),
    ]
    score_fn = partial(steps.score_block, root_samples, smoothing)
    scores_df = bind_to_session(
        apply_per_partition([blocks_df, *responses], score_fn, _SCORES_SCHEMA), spark
    )
    return scores_df.withColumn(
        "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
    )


class _Block:
    """A block of tokenized texts, encoded as indices into the word hashes in `words`."""

    def __init__(self, packets: PartitionPackets):
        ids, id_is_null, held_out, self.words, self.tokens = packets.joined("tokens")
        self.doc_ids = pa.array(ids, mask=id_is_null.astype(bool))
        self.held_out = held_out.astype(bool)
        self.lengths = np.diff(np.flatnonzero(self.tokens == _END), prepend=-1)

    def pairs(self, num_shards: int) -> tuple[np.ndarray, ...]:
        """Return each distinct bigram's context, word and shard, and each token's bigram index."""
        # Sort by context hash so that the hashes compress well.
        hash_order = np.argsort(self.words)
        keys = (
            np.argsort(hash_order)[np.roll(self.tokens, 1)] * len(self.words)
            + self.tokens
        )
        keys, bigram_idx = np.unique(keys, return_inverse=True)
        context = hash_order[keys // len(self.words)]
        word = keys % len(self.words)
        return (
            context,
            word,
            (self.words[context] >> 17 ^ self.words[word]) % num_shards,
            bigram_idx,
        )


def _tokenize(block_bytes: int, batches: Batches) -> Batches:
    first_block_id = TaskContext.get().partitionId() << 24
    for block_id, batch in enumerate(
        rebatch_by_text_size(batches, block_bytes), first_block_id
    ):
        words, lengths = split_words(pc.ascii_lower(batch["text"]))
        codes, vocabulary = encode_by_frequency(words)
        # Words are never empty, so the end token can use the hash of the empty string.
        word_bytes = [b"", *vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)]
        data = pack(
            batch["doc_id"].fill_null(0).to_numpy(),
            batch["doc_id"].is_null().to_numpy(zero_copy_only=False),
            batch["held_out"].to_numpy(zero_copy_only=False),
            np.fromiter(map(xxh3_64_intdigest, word_bytes), np.uint64).view(np.int64),
            np.insert(codes + 1, lengths.cumsum(), _END),
        )
        yield packets_to_batch(
            [Packet("tokens", block_id, block_id, data, [1, batch["text"].nbytes])]
        )


def _initial_table_counts(customers: np.ndarray, discount: float) -> np.ndarray:
    return np.floor(customers**discount).astype(np.int64)


@dataclass(frozen=True)
class _Steps:
    """Packet handlers that run on a block or shard in each training and scoring step."""

    model: PitmanYor
    shards: int
    router: Router

    def send_pairs(self, packets: PartitionPackets) -> Iterator[Packet]:
        """Send each distinct bigram's training count; held-out-only bigrams send 0 as a lookup."""
        block = _Block(packets)
        context, word, shard_ids, bigram_idx = block.pairs(self.shards)
        counts = sum_by(bigram_idx, np.repeat(~block.held_out, block.lengths))
        hashes = block.words[context], block.words[word]
        return self.router.send(packets, "pairs", shard_ids, *hashes, counts)

    def count_pairs(self, packets: PartitionPackets) -> Iterator[Packet]:
        """Sum bigram counts across blocks. Singletons always have one table and are not sampled."""
        *hashes, counts, block_ids = self.router.receive(packets, "pairs")
        encoded = pa.array(np.concatenate(hashes)).dictionary_encode()
        # Sort by hash so that sampling does not depend on block boundaries.
        vocabulary, ranks = np.unique(
            encoded.dictionary.to_numpy(), return_inverse=True
        )
        size, (context, word) = len(vocabulary), ranks[
            encoded.indices.to_numpy()
        ].reshape(2, -1)
        keys, bigram_idx = np.unique(context * size + word, return_inverse=True)
        counts, (context, word) = sum_by(bigram_idx, counts), np.divmod(keys, size)

        is_singleton = counts == 1
        is_repeated = counts > 1
        partial_counts = (
            sum_by(word, counts, size),
            sum_by(context, is_singleton, size),
            sum_by(word, is_singleton, size),
        )
        yield from self.router.send(
            packets, "lone", vocabulary % self.shards, vocabulary, *partial_counts
        )
        # Lookup slot of each requested bigram: 0 if unseen, 1 if a singleton, 2 and up if repeated.
        slots = np.where(is_repeated, 1 + is_repeated.cumsum(), counts)
        yield packets.keep("askers", block_ids, slots[bigram_idx])

        used_idx, codes = np.unique(
            [context[is_repeated], word[is_repeated]], return_inverse=True
        )
        bigrams = [vocabulary[used_idx], *codes.reshape(2, -1), counts[is_repeated]]
        yield packets.keep("dishes", *bigrams)
        tables = _initial_table_counts(counts[is_repeated], self.model.discount)
        yield from self._report_tables(packets, 0, bigrams, tables)

    def count_words(self, packets: PartitionPackets) -> Iterator[Packet]:
        """Sum token and singleton bigram counts per word, and initialize the root table counts."""
        hashes, *partial_counts, _ = self.router.receive(packets, "lone")
        vocabulary, codes = np.unique(hashes, return_inverse=True)
        word_stats = [vocabulary, *(sum_by(codes, counts) for counts in partial_counts)]
        yield packets.keep("words", *word_stats)
        assign_tables = partial(
            _initial_table_counts, discount=self.model.root_discount
        )
        yield from self._update_root(packets, 0, word_stats, assign_tables)

    def reseat_pairs(
        self, sweep: int, root: RootCounts, packets: PartitionPackets
    ) -> Iterator[Packet]:
        """Resample the table count of every repeated bigram."""
        vocabulary, context, word, customers = bigrams = packets.joined("dishes")
        (tables,) = packets.joined("tables")
        if len(tables):
            context_tables, *root_stats = self.router.answers(
                packets, "parents", vocabulary % self.shards
            )
            tables = sample_tables(
                customers,
                other_tables=context_tables[context] - tables,
                parent=root.predict(self.model, *root_stats)[word],
                discount=self.model.discount,
                strength=self.model.strength,
                random=np.random.default_rng([self.model.seed, sweep, packets.part, 1]),
            )
        return self._report_tables(packets, sweep, bigrams, tables)

    def reseat_root(
        self, sweep: int, root: RootCounts, packets: PartitionPackets
    ) -> Iterator[Packet]:
        """Resample the root table count of every word."""
        *_, tables = packets.joined("root")
        assign_tables = partial(
            sample_tables,
            other_tables=root.tables - tables,
            parent=np.full(len(tables), 1 / (root.words + 1)),
            discount=self.model.root_discount,
            strength=self.model.root_strength,
            random=np.random.default_rng([self.model.seed, sweep, packets.part, 2]),
        )
        return self._update_root(packets, sweep, packets.joined("words"), assign_tables)

    def ask_words(self, packets: PartitionPackets) -> Iterator[Packet]:
        """Request statistics for every distinct word in a block."""
        words = _Block(packets).words
        return self.router.send(packets, "asked", words % self.shards, words)

    def answer_pairs(self, packets: PartitionPackets) -> Iterator[Packet]:
        """Send each requested bigram's customer count and its table count summed over samples."""
        tables = sum(
            np.concatenate([[0, 1], sample]) for _, (sample,) in packets.each("tables")
        )
        customers = np.concatenate([[0, 1], packets.joined("dishes")[-1]])
        block_ids, slots = packets.joined("askers")
        return self.router.send(
            packets, "pair-answers", block_ids, customers[slots], tables[slots]
        )

    def answer_words(self, packets: PartitionPackets) -> Iterator[Packet]:
        """Send each requested word's training count and its three state counts from each sample."""
        vocabulary, counts, *_ = packets.joined("words")
        stats = [
            counts,
            *(array for _, arrays in packets.each("root") for array in arrays),
        ]
        hashes, block_ids = self.router.receive(packets, "asked")
        word_idx = np.searchsorted(vocabulary, hashes)
        return self.router.send(
            packets, "word-answers", block_ids, *(stat[word_idx] for stat in stats)
        )

    def score_block(
        self,
        root_samples: list[RootCounts],
        smoothing: float,
        packets: PartitionPackets,
    ) -> pa.RecordBatch:
        """Average each bigram's probability over samples, then sum log probabilities per text."""
        block = _Block(packets)
        model = self.model
        corpus = root_samples[0]
        context, word, shard_ids, bigram_idx = block.pairs(self.shards)
        customers, tables = self.router.answers(packets, "pair-answers", shard_ids)
        counts, *stats = self.router.answers(
            packets, "word-answers", block.words % self.shards
        )

        weight = len(root_samples) * customers - model.discount * tables
        for root, context_tables, *root_stats in zip(
            root_samples, stats[::3], stats[1::3], stats[2::3]
        ):
            backoff_weight = model.strength + model.discount * context_tables
            weight += backoff_weight[context] * root.predict(model, *root_stats)[word]
        # Every token is a context once, so a word's count is also its restaurant's customer count.
        log_probs = np.log10(
            weight / len(root_samples) / (model.strength + counts[context])
        )
        unigram_probs = (counts + smoothing) / (
            corpus.tokens + smoothing * (corpus.words + 1)
        )

        starts = sizes_to_offsets(block.lengths)[:-1]
        return pa.record_batch(
            {
                "doc_id": block.doc_ids,
                "held_out": block.held_out,
                "n_tokens": block.lengths,
                "n_known": np.add.reduceat(np.minimum(counts, 1)[block.tokens], starts),
                "train_tokens": np.full(len(starts), corpus.tokens),
                "base_score": np.add.reduceat(
                    np.log10(unigram_probs)[block.tokens], starts
                ),
                "score": np.add.reduceat(log_probs[bigram_idx], starts),
            }
        )

    def _report_tables(
        self,
        packets: PartitionPackets,
        sweep: int,
        bigrams: list[np.ndarray],
        tables: np.ndarray,
    ) -> Iterator[Packet]:
        """Save the table counts and send their per-context and per-word sums to the word shards."""
        vocabulary, context, word, _ = bigrams
        sums = (sum_by(codes, tables, len(vocabulary)) for codes in (context, word))
        yield packets.keep("tables", tables, version=sweep)
        yield from self.router.send(
            packets, "seated", vocabulary % self.shards, vocabulary, *sums
        )

    def _update_root(
        self,
        packets: PartitionPackets,
        sweep: int,
        word_stats: list[np.ndarray],
        assign_tables: Callable,
    ) -> Iterator[Packet]:
        """Count one root customer per child table and send the new state to the bigram shards."""
        vocabulary, counts, context_tables, root_customers = word_stats
        updates = self.router.receive(packets, "seated") or np.zeros((4, 0), np.int64)
        hashes, partial_tables, partial_customers, senders = updates
        word_idx = np.searchsorted(vocabulary, hashes)
        context_tables += sum_by(word_idx, partial_tables, len(vocabulary))
        root_customers += sum_by(word_idx, partial_customers, len(vocabulary))
        state = context_tables, root_customers, assign_tables(root_customers)
        totals = RootCounts(
            counts.sum(),
            np.count_nonzero(counts),
            root_customers.sum(),
            state[-1].sum(),
        )
        yield packets.keep("root", *state, version=sweep)._replace(totals=list(totals))
        yield from self.router.send(
            packets, "parents", senders, *(array[word_idx] for array in state)
        )
