"""Document scoring with a gated recurrent unit (GRU) language model trained on the corpus.

Text is tokenized on whitespace with ASCII lowercasing, and an end token is appended to each document. The network's
vocabulary consists of the most frequent words, the end token, and a single RARE token for all other words. The RARE
probability is distributed over the rare words and the unknown word in proportion to their smoothed counts in the full
training corpus. The model therefore covers the same tokens as the unigram baseline, so their scores are comparable.

Words are identified by a 64-bit hash.
"""

import copy
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    log10,
    monotonically_increasing_id,
    size,
    xxhash64,
)

from tripweave.functions.columns import alias_columns, fill_null
from tripweave.llm.columns import (
    BatchResults,
    iter_batch_slices,
    make_text_udf,
    with_struct_fields,
)
from tripweave.llm.gru import END, Network, Trainer
from tripweave.llm.words import WordBatch, group_sums, group_into_lists
from tripweave.operators.skew import with_shuffle_hint, skew_join
from tripweave.session import checkpointed

SMOOTHING = 0.1
RARE, FIRST_WORD = END + 1, END + 2

# Use large slices for the network: token IDs are compact, and throughput improves with more documents per batch.
NETWORK_SLICE_BYTES = 64 << 20

# A task flushes its partial word counts to the shuffle once it has buffered more than this many rows.
MAX_PARTIAL_COUNTS = 2_000_000


@dataclass(frozen=True)
class ModelSettings:
    """Model size and training hyperparameters.

    Attributes:
        words: Number of most frequent words that get their own token ID.
        units, classes: Hidden state size and number of classes in the output layer.
        lanes, steps: Batch size in sequences and number of time steps for truncated backpropagation.
        warm_up_tokens: Number of tokens to train on in a single task before the first epoch, so that all tasks start
            from a pretrained network. A smaller corpus is repeated, up to `warm_up_passes` passes.
        epochs: Number of passes over all training documents.
        broadcast_words: Number of most frequent words whose counts are broadcast. The remaining counts are looked up
            with a join, so this does not affect results.
    """

    words: int = 2048
    units: int = 16
    classes: int = 32
    lanes: int = 512
    steps: int = 16
    learning_rate: float = 0.004
    warm_up_tokens: int = 2_000_000
    warm_up_passes: int = 3
    epochs: int = 1
    broadcast_words: int = 1 << 19
    seed: int = 0


class FrequentWords:
    """Hashes and counts of the top words by descending count. The first `network_words` get their own token ID."""

    def __init__(self, hashes: np.ndarray, counts: np.ndarray, network_words: int):
        self._index = pd.Index(hashes)
        ranks = np.arange(len(hashes))
        # Append a fallback entry to each array for words missing from the index, which have rank -1.
        self._symbols = np.append(
            np.where(ranks < network_words, ranks + FIRST_WORD, RARE), RARE
        ).astype(np.int32)
        self._log_counts = np.log10(np.append(counts, 0) + SMOOTHING)

    def symbols(self, texts: pa.Array) -> np.ndarray:
        return np.concatenate(
            [
                self._look_up(WordBatch(texts[rows]))[1]
                for rows in iter_batch_slices(texts)
            ]
        )

    def measure(self, texts: pa.Array, network: Network) -> BatchResults:
        """Return each text's partial scores and unlisted words, treating those words as unseen until the join."""
        token_ids, partial_sums = [], []
        for rows in iter_batch_slices(texts):
            words = WordBatch(texts[rows])
            ranks, sequence = self._look_up(words)
            is_unlisted = ranks < 0
            is_rare = self._symbols[ranks] == RARE
            log_counts = self._log_counts[ranks]
            token_ids.append(sequence)
            columns = {
                "n_tokens": words.counts + 1,
                "n_rare": group_sums(is_rare, words.offsets),
                "log_counts": np.bincount(
                    words.owners, log_counts, len(words.counts)
                ).astype(float),
                "rare_log_counts": np.bincount(
                    words.owners, log_counts * is_rare, len(words.counts)
                ).astype(float),
                "unlisted": group_into_lists(
                    words.hashes[is_unlisted].view(np.int64),
                    words.owners[is_unlisted],
                    len(words.counts),
                ),
            }
            partial_sums.append(pa.record_batch(columns))
        batch = pa.concat_batches(partial_sums)
        log_likelihoods = network.log_likelihoods(
            np.concatenate(token_ids), batch["n_tokens"].to_numpy()
        )
        return dict(
            zip(batch.column_names, batch.columns),
            network_score=log_likelihoods / math.log(10),
        )

    def _look_up(self, words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's frequency rank and the token ID sequence, including end tokens."""
        ranks = self._index.get_indexer(words.hashes.view(np.int64))
        return ranks, np.insert(self._symbols[ranks], words.offsets[1:], END)


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and its corpus statistics. `word_counts` holds the `count` of every `word`."""

    network: Network
    frequent_words: Broadcast
    word_counts: DataFrame
    documents: int
    tokens: int
    smoothed_total: float
    smoothed_rare_total: float


def _compute_partial_counts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def merge_counts(counts: list[pa.Table]) -> list[pa.RecordBatch]:
        totals = (
            pa.concat_tables(counts)
            .group_by("word", use_threads=False)
            .aggregate([("count", "sum")])
        )
        return totals.rename_columns(["word", "count"]).to_batches()

    pending = []
    for batch in batches:
        for rows in iter_batch_slices(batch["text"]):
            words, counts = np.unique(
                WordBatch(batch["text"][rows]).hashes.view(np.int64), return_counts=True
            )
            pending.append(pa.table({"word": words, "count": counts}))
            if sum(map(len, pending)) > MAX_PARTIAL_COUNTS:
                yield from merge_counts(pending)
                pending = []
    if pending:
        yield from merge_counts(pending)


def _train_and_average(
    network: Network,
    texts: DataFrame,
    frequent_words: Broadcast,
    batch_size: int,
    steps: int,
    lr: float,
    passes: int = 1,
) -> Network:
    """Train one replica per partition and average the updates by token count (McDonald, Hall and Mann, 2010)."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = FrequentWords(*frequent_words.value)
        replica = copy.deepcopy(network)
        n_tokens = 0
        trainer = Trainer(replica, batch_size, steps, lr)
        for batch in batches:
            for rows in iter_batch_slices(batch["text"], NETWORK_SLICE_BYTES):
                token_ids = vocabulary.symbols(batch["text"][rows])
                n_tokens += len(token_ids)
                for _ in range(passes):
                    trainer.learn(token_ids)
        changed = np.flatnonzero(replica.weights != network.weights)
        deltas = (replica.weights - network.weights)[changed]
        yield pa.record_batch(
            {
                "weight": changed,
                "change": deltas,
                "tokens": np.full(len(changed), n_tokens),
            }
        )

    deltas = texts.mapInArrow(
        train_partition, "weight bigint, change float, tokens bigint"
    )
    weighted_mean = F.sum(col("change").cast("double") * col("tokens")) / F.sum(
        "tokens"
    )
    mean_deltas = deltas.groupBy("weight").agg(weighted_mean.alias("change")).toArrow()
    averaged = copy.deepcopy(network)
    averaged.weights[mean_deltas["weight"].to_numpy()] += mean_deltas[
        "change"
    ].to_numpy()
    return averaged


def train_language_model(
    docs: DataFrame, settings: ModelSettings = ModelSettings()
) -> LanguageModel:
    """Compute word counts for `docs` and train the network on all tokens.

    Null text is treated as empty, and duplicate rows are counted each time. For an empty corpus, the model assigns
    probability 0.5 each to the end token and the unknown word.
    """
    texts = docs.select("text")
    counts = texts.mapInArrow(_compute_partial_counts, "word bigint, count bigint")
    counts = checkpointed(counts.groupBy("word").agg(F.sum("count").alias("count")))
    n_docs = texts.count()
    n_words, n_distinct_words = counts.agg(
        fill_null(F.sum("count"), 0), count("*")
    ).first()
    top_words = _get_top_words(counts, max(settings.broadcast_words, settings.words))
    hashes = top_words["word"].to_numpy()
    frequent_counts = top_words["count"].to_numpy()
    broadcast = docs.sparkSession.sparkContext.broadcast

    vocab_counts = frequent_counts[: settings.words]
    rare_total = (
        n_words
        - vocab_counts.sum()
        + SMOOTHING * (n_distinct_words - len(vocab_counts) + 1)
    )
    token_counts = np.r_[n_docs + SMOOTHING, rare_total, vocab_counts + SMOOTHING]
    network = Network(token_counts, settings.units, settings.classes, settings.seed)
    if n_tokens := n_words + n_docs:
        vocab = broadcast((hashes[: settings.words], vocab_counts, settings.words))
        network = _warm_up(network, texts, vocab, n_tokens, settings)
        for _ in range(settings.epochs):
            network = _train_and_average(
                network,
                texts,
                vocab,
                settings.lanes,
                settings.steps,
                settings.learning_rate,
            )

    smoothed_total = n_tokens + SMOOTHING * (n_distinct_words + bool(n_docs) + 1)
    frequent_words = broadcast((hashes, frequent_counts, settings.words))
    return LanguageModel(
        network,
        frequent_words,
        counts,
        n_docs,
        n_tokens,
        smoothed_total,
        float(rare_total),
    )


def _get_top_words(counts: DataFrame, limit: int) -> pa.Table:
    """Return the top words by descending count, filtering on the cutoff count first to reduce task output."""
    histogram = (
        counts.groupBy("count")
        .agg(count("*").alias("words"))
        .orderBy(desc("count"))
        .limit(limit)
        .toArrow()
    )
    cutoff_index = min(
        np.searchsorted(np.cumsum(histogram["words"].to_numpy()), limit),
        len(histogram) - 1,
    )
    min_count = histogram["count"][cutoff_index].as_py() if len(histogram) else 0
    return (
        counts.where(col("count") >= min_count)
        .orderBy(desc("count"), "word")
        .limit(limit)
        .toArrow()
    )


def _warm_up(
    network: Network,
    texts: DataFrame,
    vocab: Broadcast,
    n_tokens: int,
    settings: ModelSettings,
) -> Network:
    """Pretrain on a single partition with a smaller batch size and a higher learning rate.

    Parameter averaging only helps when the replicas start from the same pretrained weights.
    """
    ratio = settings.warm_up_tokens / n_tokens
    sample = (
        texts.sample(min(ratio, 1.0), seed=settings.seed)
        .repartition(1)
        .sortWithinPartitions(xxhash64("text"))
    )
    passes = min(math.ceil(ratio), settings.warm_up_passes)
    batch_size = math.ceil(settings.lanes / 4)
    return _train_and_average(
        network,
        sample,
        vocab,
        batch_size,
        settings.steps,
        3 * settings.learning_rate,
        passes,
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return one row per input row with its `doc_id` and `score`, the log10 probability of its full `text`.

    The output also includes `n_tokens`, `n_known` (tokens seen in training), `base_score` (the log10 probability
    under the smoothed unigram model) and the model's `perplexity`. Texts are read once and never shuffled; only the
    hashes of words too rare to broadcast are joined to their counts.

    Null or empty text is scored as a single end token. Rows are scored independently, so null and duplicate IDs are
    safe, and empty input produces empty output. Other columns are ignored.
    """
    network = model.network
    frequent_words = model.frequent_words

    def make_scorer():
        vocabulary = FrequentWords(*frequent_words.value)
        return lambda texts: vocabulary.measure(texts, network)

    schema = (
        "n_tokens bigint, n_rare bigint, log_counts double, rare_log_counts double, network_score double, "
        "unlisted array<bigint>"
    )
    stats = with_struct_fields(
        docs.select("doc_id", "text"),
        make_text_udf(schema, make_scorer, NETWORK_SLICE_BYTES)("text"),
    )
    # Checkpoint so that the generated row IDs stay stable.
    stats = checkpointed(
        stats.drop("text").withColumn("row", monotonically_increasing_id())
    )
    unlisted = stats.select("row", explode("unlisted").alias("word"))
    matched = skew_join(unlisted, with_shuffle_hint(model.word_counts), ["word"])
    correction = F.sum(log10(col("count") / SMOOTHING + 1))
    corrections = matched.groupBy("row").agg(
        count("*").alias("n_found"), correction.alias("gain")
    )
    sums = stats.withColumn("unlisted", size("unlisted")).join(
        with_shuffle_hint(corrections), "row", "left"
    )
    sums = sums.fillna(0, ["n_found", "gain"])

    log_counts = (
        col("log_counts") + col("gain") + math.log10(model.documents + SMOOTHING)
    )
    rare_log_prob = (
        col("rare_log_counts")
        + col("gain")
        - col("n_rare") * math.log10(model.smoothed_rare_total)
    )
    score = col("network_score") + rare_log_prob
    columns = {
        "n_known": col("n_tokens")
        - col("unlisted")
        + col("n_found")
        - int(model.documents == 0),
        "base_score": log_counts - col("n_tokens") * math.log10(model.smoothed_total),
        "score": score,
        "perplexity": F.pow(10.0, -score / col("n_tokens")),
    }
    return sums.select("doc_id", "n_tokens", *alias_columns(columns))
