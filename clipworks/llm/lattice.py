"""Language-model scores from a subword lattice.

An existing subword vocabulary spans a lattice of all segmentations of a word; a forward recursion in
log space sums their probabilities, so a text's score is its marginal log probability and not
that of one segmentation.  The pieces' weights start from the vocabulary's own scores and are fitted by
expectation-maximisation to the words of the training texts.

A word seen in training is one more arc over its whole length, weighted by its discounted count; the
segmentations share the discounted mass, so their weights are fitted to the words that were discounted.

Pieces never cross white space, so each distinct word is scored once for the whole corpus.  Frequent words (a
bounded table) are broadcast to the texts, the others meet their scores in a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipworks.llm.storage import stored
from clipworks.llm.text import LOWER, SPACED, _BYTE_VALUES, _power, mix, slices, words

FREQUENT_WORDS = 400_000
EM_ROUNDS = 4
FULL_ROUNDS = 2
_BEGIN = b" "  # stands before a word's first piece
_FILTER_BITS = 22
_LONG = 64


def read_pieces(path: str) -> tuple[list[bytes], np.ndarray]:
    """Pieces (word begins as a blank) and their scores from a sentencepiece model file."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    scores: dict[bytes, float] = {}
    for k in range(model.get_piece_size()):
        if not (model.is_control(k) or model.is_unknown(k) or model.is_byte(k)):
            piece = LOWER[np.frombuffer(model.id_to_piece(k).replace("▁", " ").encode(), np.uint8)].tobytes()
            scores[piece] = max(model.get_score(k), scores.get(piece, -np.inf))
    return list(scores), np.array(list(scores.values()))


class Lattice:
    """Pieces with log probabilities; every single byte is a piece, so each word has a segmentation."""

    def __init__(self, pieces: list[bytes], scores: np.ndarray):
        known = dict(zip(pieces, scores.tolist()))
        usable = {p: s for p, s in known.items() if p and b" " not in p[1:]}
        lowest = min(usable.values(), default=0.0)
        for b in range(256):
            usable.setdefault(bytes([b]), lowest)
        self.pieces = sorted(usable)
        rank = np.array([usable[p] for p in self.pieces])
        weight = 1 / (2 + rank.max() - rank)  # merge ranks as scores: frequencies fall about as 1 / rank
        self.log_p = np.log(weight / weight.sum())
        self.longest = max(map(len, self.pieces))
        self.index = {p: k for k, p in enumerate(self.pieces)}
        hashes = np.concatenate([self._hashes(np.frombuffer(p, np.uint8)[None])[1][:, -1] for p in self.pieces])
        hashes = mix(hashes)
        self.order = np.argsort(hashes)
        self.hashes = hashes[self.order]
        self.present = np.zeros(1 << _FILTER_BITS, bool)
        self.present[hashes >> np.uint64(64 - _FILTER_BITS)] = True

    @staticmethod
    def _hashes(table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sums = np.zeros((table.shape[0], table.shape[1] + 1), np.uint64)
        np.cumsum(_BYTE_VALUES[table] * _power("up", table.shape[1]), axis=1, out=sums[:, 1:])
        return _power("down", table.shape[1] + 1), sums

    def _arcs(self, table: np.ndarray) -> list[tuple[int, int, np.ndarray, np.ndarray]]:
        """Where pieces fit into words of one length: begin, end, words, pieces; by end."""
        down, sums = self._hashes(table)
        found = []
        for end in range(1, table.shape[1] + 1):
            for begin in range(max(0, end - self.longest), end):
                own = mix((sums[:, end] - sums[:, begin]) * down[begin])
                rows = np.flatnonzero(self.present[own >> np.uint64(64 - _FILTER_BITS)])
                at = np.minimum(np.searchsorted(self.hashes, own[rows]), len(self.hashes) - 1)
                fits = self.hashes[at] == own[rows]
                if fits.any():
                    found.append((begin, end, rows[fits], self.order[at[fits]]))
        return found

    def _forward(self, shape: tuple[int, int], arcs) -> np.ndarray:
        alpha = np.full((shape[1] + 1, shape[0]), -np.inf)
        alpha[0] = 0
        for begin, end, rows, piece in arcs:
            alpha[end, rows] = np.logaddexp(alpha[end, rows], alpha[begin, rows] + self.log_p[piece])
        return alpha

    def _long_word(self, word: bytes) -> float:
        alpha = [0.0]
        for end in range(1, len(word) + 1):
            terms = [alpha[b] + self.log_p[k] for b in range(max(0, end - self.longest), end) if (k := self.index.get(word[b:end])) is not None]
            top = max(terms)
            alpha.append(top + float(np.log(np.exp(np.array(terms) - top).sum())))
        return alpha[-1]

    def _by_length(self, found: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        for size in np.unique(sizes):
            own = np.flatnonzero(sizes == size)
            for part in np.array_split(own, len(own) // 50_000 + 1):
                yield part, np.frombuffer(b"".join(_BEGIN + found[k] for k in part), np.uint8).reshape(len(part), size + 1)

    def score(self, found: list[bytes]) -> np.ndarray:
        """Marginal log probability of each word over all its segmentations."""
        out = np.empty(len(found))
        for own, table in self._by_length(found):
            if table.shape[1] > _LONG:
                out[own] = [self._long_word(row.tobytes()) for row in table]
            else:
                out[own] = self._forward(table.shape, self._arcs(table))[-1]
        return out

    def expected(self, found: list[bytes], counts: np.ndarray) -> np.ndarray:
        """How often each piece is used in the words, by the present weights.  Words of over 64 bytes
        use their bytes."""
        total = np.zeros(len(self.pieces))
        single = np.array([self.index[bytes([b])] for b in range(256)])
        for own, table in self._by_length(found):
            times = counts[own].astype(float)
            if table.shape[1] > _LONG:
                total += np.bincount(single[table].ravel(), np.repeat(times, table.shape[1]), len(total))
                continue
            arcs = self._arcs(table)
            alpha = self._forward(table.shape, arcs)
            beta = np.full_like(alpha, -np.inf)
            beta[-1] = 0
            for begin, end, rows, piece in reversed(arcs):
                after = self.log_p[piece] + beta[end, rows]
                share = np.exp(alpha[begin, rows] + after - alpha[-1, rows])
                total += np.bincount(piece, share * times[rows], len(total))
                beta[begin, rows] = np.logaddexp(beta[begin, rows], after)
        return total

    def refit(self, used: np.ndarray) -> None:
        """Weights from usage counts; a hundredth of a use is added to each piece."""
        self.log_p = np.log((used + 0.01) / (used + 0.01).sum())


@dataclass
class Discounts:
    """What words seen once, twice or more often give up to unseen words, and the total count."""

    steps: tuple[float, float, float]
    total: int
    free: float

    @classmethod
    def of(cls, kinds: list[int], distinct: int, total: int) -> Discounts:
        """From the numbers of words seen once to four times (absolute discounting in three steps)."""
        once, twice, thrice, four = kinds
        rate = once / (once + 2 * twice) if once else 0.5
        raw = (1 - 2 * rate * twice / max(once, 1), 2 - 3 * rate * thrice / max(twice, 1), 3 - 4 * rate * four / max(thrice, 1))
        steps = tuple(float(min(max(d, 0.1), 0.9 * (k + 1))) for k, d in enumerate(raw))
        given = steps[0] * once + steps[1] * twice + steps[2] * (distinct - once - twice)
        return cls(steps, total, max(given, 0.5))

    def given(self, counts: np.ndarray) -> np.ndarray:
        return np.array([0.0, *self.steps])[np.minimum(counts, 3)]

    def log_p(self, counts: np.ndarray, marginal: np.ndarray) -> np.ndarray:
        """Log probability of words from their counts and their log marginals over segmentations."""
        total = np.log(self.total + (self.free if self.total == 0 else 0))
        with np.errstate(divide="ignore"):
            own = np.log(np.maximum(counts - self.given(counts), 0)) - total
        return np.logaddexp(own, np.log(self.free) - total + marginal)


@dataclass
class LatticeModel:
    """A fitted lattice with the words it was applied to: ``frequent`` ones as arrays (key, count in the training
    texts, log probability), the others as the table ``words`` with columns ``key, count, log_p``."""

    lattice: Lattice
    words: DataFrame
    training_texts: int
    training_tokens: int
    distinct_tokens: int
    frequent: tuple[np.ndarray, np.ndarray, np.ndarray]
    log_end: float


def _word_counts(docs: DataFrame, training: Column) -> DataFrame:
    """Each distinct word of the texts with its count in the training texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fitted = batch.column("training").to_numpy(zero_copy_only=False).astype(bool)
            for span in slices(batch.column("text")):
                found = words(span, SPACED)
                keys, at, which = np.unique(found.hashes, return_index=True, return_inverse=True)
                weights = np.repeat(fitted[span.first : span.first + len(span)], found.counts)
                data = LOWER[span.data].tobytes()
                spelled = [data[a:b] for a, b in zip(found.starts[at].tolist(), found.ends[at].tolist())]
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(spelled, pa.binary()), pa.array(np.bincount(which, weights, len(keys)).astype(np.int64))], ["key", "word", "count"])

    texts = docs.select(F.coalesce(training, F.lit(False)).alias("training"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(count, "key long, word binary, count long").groupBy("key", "word").agg(F.sum("count").alias("count"))


def fit_lattice(docs: DataFrame, training: Column, pieces_path: str, frequent: int = FREQUENT_WORDS) -> LatticeModel:
    """Fit the piece weights to the texts that ``training`` selects, and score every word of ``docs``.

    The first rounds use the most frequent words (``frequent`` at most, gathered once), the last round all words of the
    training texts.  Without training texts the vocabulary's own scores stay.
    """
    spark = docs.sparkSession
    counted = stored(_word_counts(docs, training), "word-counts")
    texts = docs.where(F.coalesce(training, F.lit(False))).count()
    times = F.col("count")
    levels = (
        counted.where(times > 0)
        .groupBy(F.when(times <= 4, times).otherwise(F.floor(F.log2(times) * 4) + 100).alias("level"))
        .agg(F.count("*").alias("words"), F.min(times).alias("least"), F.sum(times).alias("tokens"))
        .orderBy(F.desc("level"))
        .collect()
    )
    least, held = 1 << 62, 0
    for r in levels:
        held += r["words"]
        if held > frequent:
            break
        least = r["least"]
    tokens, distinct = sum(r["tokens"] for r in levels) + texts, sum(r["words"] for r in levels) + (texts > 0)
    kinds = {r["level"]: r["words"] for r in levels}
    discounts = Discounts.of([kinds.get(k, 0) for k in (1, 2, 3, 4)], distinct, tokens)
    lattice = Lattice(*read_pieces(pieces_path))
    head = counted.where(times >= least).toArrow().combine_chunks().sort_by("key")
    spelled, counts = head["word"].to_pylist(), head["count"].to_numpy()
    for _ in range(EM_ROUNDS if len(spelled) else 0):
        lattice.refit(lattice.expected(spelled, discounts.given(counts)))
    for _ in range(FULL_ROUNDS if levels else 0):
        lattice.refit(_usage(counted.where(times > 0), lattice, discounts))
    shared = spark.sparkContext.broadcast((lattice, discounts))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, given = shared.value
        for batch in batches:
            marginal = weights.score(batch.column("word").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("count"), pa.array(given.log_p(batch.column("count").to_numpy(), marginal))], ["key", "count", "log_p"])

    rare = counted.where(times < least).mapInArrow(score, "key long, count long, log_p double")
    table = (head["key"].to_numpy(), counts, discounts.log_p(counts, lattice.score(spelled)))
    log_end = float(np.log(max(texts, 0.5) / max(tokens, 1)))
    return LatticeModel(lattice, rare, texts, tokens, distinct, table, log_end)


def _usage(counted: DataFrame, lattice: Lattice, discounts: Discounts) -> np.ndarray:
    """Expected uses of each piece over all words of the training texts."""
    shared = counted.sparkSession.sparkContext.broadcast((lattice, discounts))

    def usage(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, given = shared.value
        total = np.zeros(len(weights.pieces))
        for batch in batches:
            total += weights.expected(batch.column("word").to_pylist(), given.given(batch.column("count").to_numpy()))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["piece", "used"])

    rows = counted.select("word", "count").mapInArrow(usage, "piece long, used double").groupBy("piece").agg(F.sum("used").alias("used")).toArrow()
    used = np.zeros(len(lattice.pieces))
    used[rows["piece"].to_numpy()] = rows["used"].to_numpy()
    return used


def score_documents(docs: DataFrame, model: LatticeModel) -> DataFrame:
    """``doc_id, n_tokens, n_known, base_score, score`` for every row of ``docs``.

    Tokens are the lower-cased words and one end.  ``base_score`` is the log10 probability by word counts with one added to each,
    ``score`` that of the lattice.  Null and empty texts hold only the end.  Repeated rows are scored one by one.  ``docs``
    must be among the texts that the model's word table was made from.
    """
    log_total = float(np.log10(model.training_tokens + model.distinct_tokens + 1))
    shared = docs.sparkSession.sparkContext.broadcast(model.frequent)
    ends, log_end = model.training_texts, model.log_end

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, log_p = shared.value
        base = np.log10(counts + 1) - log_total
        for batch in batches:
            row = batch.column("row").to_numpy()
            ids = batch.column("doc_id").cast(pa.int64())
            for span in slices(batch.column("text")):
                found = words(span, SPACED)
                own = found.hashes.view(np.int64)
                text = np.repeat(np.arange(len(span)), found.counts)
                distinct, which = np.unique(own, return_inverse=True)
                at = np.minimum(np.searchsorted(keys, distinct), max(len(keys) - 1, 0))
                hit = keys[at] == distinct if len(keys) else np.zeros(len(distinct), bool)
                at, hit = at[which], hit[which]
                add = lambda values: np.bincount(text[hit], values[at[hit]], len(span))
                left = ~hit
                order = np.lexsort((own[left], text[left]))
                rest, of = own[left][order], text[left][order]
                new = np.flatnonzero(np.concatenate([[True], (rest[1:] != rest[:-1]) | (of[1:] != of[:-1])])) if len(rest) else np.zeros(0, np.int64)
                times = np.diff(np.concatenate([new, [len(rest)]]))
                numbers = row[span.first : span.first + len(span)]
                # One row carries what is known of the text, under a key of its own; one for each rare word follows.
                zeros = np.zeros(len(new))
                columns = {
                    "row": np.concatenate([numbers, numbers[of[new]]]),
                    "key": np.concatenate([mix(numbers.astype(np.uint64)).view(np.int64), rest[new]]),
                    "times": np.concatenate([np.zeros(len(span), np.int64), times]),
                    "n_tokens": np.concatenate([found.counts + 1, times * 0]),
                    "n_known": np.concatenate([np.bincount(text[hit], minlength=len(span)) + (ends > 0), times * 0]),
                    "base": np.concatenate([add(base) + np.log10(ends + 1) - log_total, zeros]),
                    "log_p": np.concatenate([add(log_p) + log_end, zeros]),
                }
                own_ids = pa.concat_arrays([ids.slice(span.first, len(span)), pa.nulls(len(new), pa.int64())])
                yield pa.RecordBatch.from_arrays([own_ids, *map(pa.array, columns.values())], ["doc_id", *columns])

    texts = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), F.col("text").cast("string").alias("text"))
    looked = texts.mapInArrow(look_up, "doc_id long, row long, key long, times long, n_tokens long, n_known long, base double, log_p double")
    rare = model.words.select("key", F.col("count").alias("seen"), F.col("log_p").alias("word_log_p"))
    times, seen = F.col("times"), F.coalesce(F.col("seen"), F.lit(0))
    return (
        looked.join(rare, "key", "left")
        .groupBy("row")
        .agg(
            F.max("doc_id").alias("doc_id"),
            F.sum("n_tokens").alias("n_tokens"),
            F.sum(F.col("n_known") + F.when(seen > 0, times).otherwise(0)).alias("n_known"),
            F.sum(F.col("base") + times * (F.log10(seen + 1) - log_total)).alias("base_score"),
            (F.sum(F.col("log_p") + F.when(times > 0, times * F.col("word_log_p")).otherwise(0.0)) / float(np.log(10))).alias("score"),
        )
        .drop("row")
    )
