"""Language-model scores by masked pseudo-likelihood.

A small network predicts each token from the two tokens on either side of it:
every neighbour position has its own embedding, their sum passes a tanh layer,
and a softmax names the hidden token. A text's score is the sum of the log
probabilities of all its tokens, each predicted as if it were masked.

Every word of the corpus has a probability of its own. The network predicts the most
frequent words themselves, more of them the more words the corpus has, and of the
others the class, given by their ending; a word's share of its class follows from
the word counts. Words that make up a good part of the corpus are known to every
task; the rarer ones, whose number grows with the corpus, stay in a table and
meet the texts by a join.

Training is spread over the corpus: every partition trains a copy of the network
on its own documents, and the copies are averaged after each round.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagelake.sources.lake import fresh_location

#: Classes of the words without a token of their own. Token 0 stands for the space beyond either end of a text.
CLASSES = 64
#: Every task knows the words that are more than one in so many; there are always fewer of them than this.
KNOWN = 1_000_000
HIDDEN = 16
AROUND = (-2, -1, 1, 2)
#: Every position of every text is a training example in one of the rounds.
TRAINING_ROUNDS = 2
#: Tasks that add up the networks of all partitions; the driver gets one sum from each.
SUMS = 16
#: Positions handled at once. Matrix products of this size run on one thread; larger ones keep idle threads spinning.
BATCH = 256


def word_counts(documents: DataFrame) -> DataFrame:
    """word and count over all documents, in lower case."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter[str] = Counter()
            for text in batch["text"].to_pylist():
                found.update(text.lower().split() if text else ())
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["word", "count"])

    return documents.select("text").mapInArrow(count, "word string, count long").groupBy("word").agg(F.sum("count").alias("count"))


def word_class(word: str) -> int:
    return zlib.crc32(word[-2:].encode()) % CLASSES


def class_column() -> Column:
    """``word_class`` of the column ``word``."""
    return (F.crc32(F.right("word", F.lit(2)).cast("binary")) % CLASSES).cast("int")


class Vocabulary(dict):
    """Place of each known word in ``tokens`` and ``shares``.

    The most frequent words have a token of their own, the others that of their
    class. ``shares`` has the log of each known word's share of its token,
    ``totals`` the number of words in each class. Unknown words take their class's place, whose share is 0.
    """

    def __init__(self, known: dict[str, int], frequent: int, totals: list[int]):
        ranked = sorted(known, key=lambda word: (-known[word], word))
        own, others = ranked[:frequent], ranked[frequent:]
        self.frequent, self.totals = len(own), list(totals)
        for word in own:
            self.totals[word_class(word)] -= known[word]
        first = 1 + len(own) + CLASSES
        super().__init__({word: 1 + i for i, word in enumerate(own)} | {word: first + i for i, word in enumerate(others)})
        kinds = np.array([word_class(word) for word in others], np.int64)
        counts = np.array([known[word] for word in others], float)
        self.tokens = np.concatenate((np.arange(first), 1 + len(own) + kinds))
        self.shares = np.concatenate((np.zeros(first), np.log(counts / np.array(self.totals, float)[kinds])))

    def __reduce__(self) -> tuple:
        return _vocabulary, (dict(self), vars(self))

    def __missing__(self, word: str) -> int:
        return 1 + self.frequent + word_class(word)


def _vocabulary(places: dict[str, int], state: dict) -> Vocabulary:
    made = Vocabulary.__new__(Vocabulary)
    made.update(places)
    vars(made).update(state)
    return made


def vocabulary_of(words: DataFrame) -> Vocabulary:
    """The vocabulary of a table of all words and their counts."""
    totals, distinct = [0] * CLASSES, 0
    for row in words.groupBy(class_column().alias("kind")).agg(F.sum("count").alias("total"), F.count("word").alias("words")).collect():
        totals[row["kind"]] = row["total"]
        distinct += row["words"]
    known = words.where(F.col("count") * KNOWN > sum(totals)).collect()
    return Vocabulary({row["word"]: row["count"] for row in known}, frequent_words(distinct), totals)


def frequent_words(distinct: int) -> int:
    """How many words get a token of their own in a corpus with so many distinct ones."""
    return int(4 * distinct ** (1 / 3))


@dataclass
class Network:
    """Weights for ``tokens`` tokens, all in one array.

    Tokens stand in rows of ``side``. The network names the hidden token's row first and
    then its place within the row, so a prediction costs two short softmaxes
    instead of one over all tokens.
    """

    weights: np.ndarray
    tokens: int

    @classmethod
    def fresh(cls, tokens: int) -> Network:
        size = sum(int(np.prod(shape)) for shape in cls.shapes(tokens))
        return cls(np.random.default_rng(11).normal(0, 0.1, size).astype(np.float32), tokens)

    @staticmethod
    def shapes(tokens: int) -> tuple[tuple[int, ...], ...]:
        """Of the neighbours' embeddings, the hidden bias, the outputs for rows and places, their bias, and each row's own bias for its places."""
        side = isqrt(tokens - 1) + 1
        return (len(AROUND) * tokens, HIDDEN), (HIDDEN,), (HIDDEN, 2 * side), (2 * side,), (side, side)

    def parts(self) -> list[np.ndarray]:
        shapes = self.shapes(self.tokens)
        ends = np.cumsum([int(np.prod(shape)) for shape in shapes])
        return [x.reshape(shape) for x, shape in zip(np.split(self.weights, ends[:-1]), shapes)]

    def neighbours(self, padded: np.ndarray, at: np.ndarray) -> list[np.ndarray]:
        """For each place around the positions, the embedding rows of the tokens there."""
        return [padded[at + step] + k * self.tokens for k, step in enumerate(AROUND)]

    def predicted(self, near: list[np.ndarray], hidden_tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The hidden layer, the exponentials for rows and places as an array of (position, 2, side), and the hidden tokens' rows and places."""
        embedded, first_bias, out, bias, within = self.parts()
        own = np.stack(np.divmod(hidden_tokens, len(within)))
        hidden = np.tanh(sum(embedded.take(rows, 0) for rows in near) + first_bias)
        scores = (hidden @ out + bias).reshape(len(hidden), 2, -1)
        scores[:, 1] += within.take(own[0], 0)
        return hidden, np.exp(scores, out=scores), own

    def log_likelihood(self, padded: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Log probability of the token at each position, given its neighbours."""
        found = np.zeros(len(at), np.float32)
        for start in range(0, len(at), BATCH):
            part = at[start : start + BATCH]
            _, odds, own = self.predicted(self.neighbours(padded, part), padded[part])
            places = np.arange(len(part))
            found[start : start + BATCH] = np.log(odds[places, 0, own[0]] * odds[places, 1, own[1]] / odds.sum(2).prod(1))
        return found

    def train(self, padded: np.ndarray, at: np.ndarray, rate: float) -> None:
        """One pass of gradient steps over the given positions, in place."""
        embedded, first_bias, out, bias, within = self.parts()
        for start in range(0, len(at), BATCH):
            part = at[start : start + BATCH]
            near, places = self.neighbours(padded, part), np.arange(len(part))
            hidden, p, own = self.predicted(near, padded[part])
            p /= p.sum(2, keepdims=True)
            p[places, 0, own[0]] -= 1
            p[places, 1, own[1]] -= 1
            p *= rate / len(part)
            flat = p.reshape(len(part), -1)
            back = (flat @ out.T) * (1 - hidden**2)
            out -= hidden.T @ flat
            bias -= flat.sum(0)
            first_bias -= back.sum(0)
            subtract_rows(within, own[0], p[:, 1])
            for rows in near:
                subtract_rows(embedded, rows, back)
            if start // BATCH % 64 == 0:
                np.clip(self.weights, -6, 6, out=self.weights)  # keeps every exponential finite


def subtract_rows(table: np.ndarray, rows: np.ndarray, changes: np.ndarray) -> None:
    """Subtracts each change from its row of a table; rows may repeat."""
    width = table.shape[1]
    np.subtract.at(table.reshape(-1), (rows[:, None] * width + np.arange(width)).ravel(), changes.ravel())  # far faster on flat arrays


def laid_out(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All token rows in one array with two blanks between texts, and the positions of the tokens."""
    sizes = np.array([len(t) for t in texts], np.int64)
    starts = 2 + np.cumsum(sizes + 2) - (sizes + 2)
    padded = np.zeros(int(sizes.sum()) + 2 * len(texts) + 2, np.int64)
    at = np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
    if len(at):
        padded[at] = np.concatenate(texts)
    return padded, at


def trained_in(turn: int, texts: list[np.ndarray], at: np.ndarray) -> np.ndarray:
    """The positions that a round trains on, counted from each text's start, so that they do not depend on how texts are batched."""
    sizes = np.array([len(t) for t in texts], np.int64)
    place = np.arange(len(at)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return at[place % TRAINING_ROUNDS == turn]


def encoded(text: Column, vocabulary: Vocabulary) -> Column:
    """``struct<tokens: binary, share: double, rare: array<string>>`` of whole texts.

    ``share`` sums the log shares of the known words; ``rare`` lists the words that the vocabulary does not know.
    """
    first, last, kind = 1 + vocabulary.frequent, vocabulary.frequent + CLASSES, token_type(vocabulary)

    @F.arrow_udf("tokens binary, share double, rare array<string>")
    def encode(texts: pa.Array) -> pa.Array:
        tokens, shares, rare = [], [], []
        for text in texts:
            words = (text.as_py() or "").lower().split()
            places = np.fromiter(map(vocabulary.__getitem__, words), np.int64, len(words))
            tokens.append(vocabulary.tokens[places].astype(kind).tobytes())
            shares.append(vocabulary.shares[places].sum())
            rare.append([words[i] for i in np.flatnonzero((places >= first) & (places <= last))])
        return pa.StructArray.from_arrays([pa.array(tokens, pa.binary()), pa.array(shares, pa.float64()), pa.array(rare, pa.list_(pa.string()))], ["tokens", "share", "rare"])

    return encode(text)


def token_type(vocabulary: Vocabulary) -> np.dtype:
    """The smallest integer type that holds every token."""
    return np.min_scalar_type(vocabulary.frequent + CLASSES)


def train(texts: DataFrame, vocabulary: Vocabulary) -> Network:
    """The network of a corpus with a column of encoded ``tokens``."""
    network, kind = Network.fresh(1 + vocabulary.frequent + CLASSES), token_type(vocabulary)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, seen = 0.0, 0
        for batch in batches:
            for weights, positions in zip(batch["weights"].to_pylist(), batch["seen"].to_pylist()):
                total, seen = total + np.frombuffer(weights), seen + positions
        if seen:
            yield one_row(total, seen)

    for turn in range(TRAINING_ROUNDS):

        def learn(batches: Iterator[pa.RecordBatch], begun: Network = network, turn: int = turn, rate: float = 0.5 / (1 + turn)) -> Iterator[pa.RecordBatch]:
            # numpy updates an array of unpickled type several times slower, and a plain copy keeps that type
            own, seen = Network(begun.weights.astype(np.float32), begun.tokens), 0
            for batch in batches:
                found = [np.frombuffer(tokens, kind) for tokens in batch["tokens"].to_pylist()]
                padded, at = laid_out(found)
                at = np.random.default_rng(len(at)).permutation(trained_in(turn, found, at))
                own.train(padded, at, rate)
                seen += len(at)
            if seen:
                yield one_row(own.weights.astype(float) * seen, seen)

        copies = texts.select("tokens").mapInArrow(learn, "weights binary, seen long")
        sums = copies.repartition(SUMS).mapInArrow(add, "weights binary, seen long").collect()
        if not sums:
            break
        mean = sum(np.frombuffer(row["weights"]) for row in sums) / sum(row["seen"] for row in sums)
        network = Network(mean.astype(np.float32), network.tokens)
    return network


def one_row(weights: np.ndarray, seen: int) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([weights.tobytes()], pa.binary()), pa.array([seen], pa.int64())], ["weights", "seen"])


def log_probability(tokens: Column, vocabulary: Vocabulary, network: Network) -> Column:
    """``struct<n_tokens: bigint, log_prob: double>`` of encoded texts; 0 and 0.0 for those without words."""
    kind = token_type(vocabulary)

    @F.arrow_udf("n_tokens long, log_prob double")
    def score(texts: pa.Array) -> pa.Array:
        sizes, sums = [], []
        for start in range(0, len(texts), 500):
            found = [np.frombuffer(text, kind) for text in texts.slice(start, 500).to_pylist()]
            padded, at = laid_out(found)
            running = np.concatenate(([0.0], np.cumsum(network.log_likelihood(padded, at), dtype=float)))
            ends = np.cumsum([0, *map(len, found)])
            sizes += map(len, found)
            sums += (running[ends[1:]] - running[ends[:-1]]).tolist()
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(sums, pa.float64())], ["n_tokens", "log_prob"])

    return score(tokens)


def rare_shares(texts: DataFrame, words: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """id and ``rare_share``: per text, the sum of the log shares of its ``rare`` words."""
    totals = F.array(*[F.lit(float(total)) for total in vocabulary.totals])
    met = texts.select("id", F.explode("rare").alias("word")).join(words, "word")
    return met.groupBy("id").agg(F.sum(F.log(F.col("count") / F.get(totals, class_column()))).alias("rare_share"))


def scored(documents: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The documents with ``n_tokens`` and ``log_prob`` from a network trained on themselves; columns of those names are replaced.

    ``columns`` names the columns of the documents to return, all by default. Null
    texts and texts without words have 0 tokens and a log probability of 0.
    Repeated rows are all kept and all count as text of the corpus.

    Texts are encoded once, into a table that training and scoring read.
    """
    spark, kept = documents.sparkSession, [c for c in columns or documents.columns if c not in ("n_tokens", "log_prob")]
    words = word_counts(documents).checkpoint()
    vocabulary = vocabulary_of(words)
    folder = fresh_location(spark, "tokens")
    row = F.struct(*[documents[c] for c in kept]).alias("row")
    documents.select(row, encoded(documents["text"], vocabulary).alias("found")).select(
        F.monotonically_increasing_id().alias("id"), "row", "found.*"
    ).write.parquet(folder)
    texts = spark.read.parquet(folder)
    found = texts.select("id", "row", "share", log_probability(F.col("tokens"), vocabulary, train(texts, vocabulary)).alias("found"))
    met = found.join(rare_shares(texts, words, vocabulary), "id", "left")
    log_prob = F.col("found.log_prob") + F.col("share") + F.coalesce("rare_share", F.lit(0.0))
    return met.select("row.*", F.col("found.n_tokens").alias("n_tokens"), log_prob.alias("log_prob"))
