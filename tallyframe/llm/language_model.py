"""Scoring documents with an n-gram language model learned from the whole corpus.

The model is a weighted automaton.  Its states are the word sequences seen in
training, from the empty one to ``order - 1`` words.  A state has an arc for each
word seen after it, and a failure arc to the state that drops its first word.
One left-to-right pass over a text carries the state and adds up the weights.

With ``c`` for training counts and ``K`` for ``PRIOR``, an arc from h by word w weighs
log((c(hw) + K * P(w | h')) / (c(h) + K)), h' being h without its first word, and
the failure arc of h log(K / (c(h) + K)).  The probabilities after each state add up to 1.

The model of a large corpus fits no machine.  So documents are dealt into chunks, and
each chunk gets the part of the model that its own texts can reach:

1. a chunk sends its distinct n-grams and their counts, as packed arrays, to the shards
   that own them (one row per chunk and shard, like the blocks of a shuffle);
2. a shard adds up the counts of all chunks and answers each with the totals;
3. the chunk builds its automaton from the answers and scores its texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm import wordhash
from tallyframe.tables import read_table

#: Words per n-gram, at most.
ORDER = 2
#: Weight of the shorter context, in observations.
PRIOR = 20.0
#: Tokens that one lane of the traversal scores.
LANE = 512
_END = wordhash.keys(1, 11)[0]


def _tokens(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Token hashes of all texts, an end token closing each, and the offset of each text."""
    parts, counts = [], []
    for row, end, data, offsets in wordhash.blocks(texts):
        words, starts = wordhash.hash_words(data, offsets, lower=True)
        parts.append(np.insert(words, starts[1:], _END))
        counts.append(np.diff(starts) + 1)
    counts = np.concatenate(counts) if counts else np.zeros(0, np.int64)
    return (np.concatenate(parts) if parts else np.zeros(0, np.uint64)), np.concatenate(([0], np.cumsum(counts)))


def _grams(tokens: np.ndarray, starts: np.ndarray, order: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For n = 1 to ``order``: the n-gram that ends at each position, and whether it is within its text."""
    place = np.arange(len(tokens)) - np.repeat(starts[:-1], np.diff(starts))
    grams = [(tokens, np.ones(len(tokens), bool))]
    for n in range(2, order + 1):
        longer = np.zeros_like(tokens)
        longer[1:] = wordhash.join_hashes(grams[-1][0][:-1], tokens[1:])
        grams.append((longer, place >= n - 1))
    return grams


def _requests(table: pa.Table, shards: int, order: int) -> pa.Table:
    """A chunk's distinct n-grams with their counts in its training texts, cut by shard."""
    tokens, starts = _tokens(table["text"])
    train = np.repeat(table["train"].to_numpy(), np.diff(starts))
    rows = []
    for n, (grams, inside) in enumerate(_grams(tokens, starts, order), 1):
        known, where = np.unique(grams[inside], return_inverse=True)
        counts = np.bincount(where[train[inside]], minlength=len(known)).astype("<u4")
        cuts = np.searchsorted(_shard_of(known, shards), np.arange(shards + 1))
        rows += [(table["chunk"][0].as_py(), n, shard, known[a:b].tobytes(), counts[a:b].tobytes())
                 for shard, (a, b) in enumerate(zip(cuts[:-1], cuts[1:]))]
    names = ["chunk", "n", "shard", "grams", "counts"]
    types = [pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.binary()]
    return pa.table({name: pa.array(column, kind) for name, kind, column in zip(names, types, zip(*rows))})


def _shard_of(grams: np.ndarray, shards: int) -> np.ndarray:
    """Shards own ranges of hashes, so the n-grams of a shard are neighbours in sorted order."""
    return ((grams >> np.uint64(32)) * np.uint64(shards)) >> np.uint64(32)


def _totals(table: pa.Table) -> pa.Table:
    """A shard's answers: for each request the corpus-wide counts of its n-grams, in their order."""
    grams = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["grams"]]
    counts = np.concatenate([np.frombuffer(x.as_buffer(), "<u4") for x in table["counts"]])
    known, where = np.unique(np.concatenate(grams), return_inverse=True)
    totals = np.bincount(where, counts, len(known)).astype("<i8")
    answers = np.split(totals[where], np.cumsum([len(g) for g in grams])[:-1])
    size = len(table)
    return pa.table({"chunk": table["chunk"], "n": table["n"], "shard": table["shard"],
                     "totals": pa.array([a.tobytes() for a in answers], pa.binary()),
                     "tokens": pa.array([int(totals.sum())] * size, pa.int64()),
                     "types": pa.array([int(np.count_nonzero(totals))] * size, pa.int64())})


class Automaton:
    """The states and arcs that the n-grams of one chunk can reach.

    Entry i stands for one n-gram: the arc that ends in its last word and, if it
    is shorter than ``order`` words and was seen in training, a state.
    """

    def __init__(self, grams, totals: list[np.ndarray], tokens: int, types: int, prior: float):
        known = [np.unique(g[inside], return_index=True) for g, inside in grams]
        heads = np.cumsum([0] + [len(k) for k, _ in known])
        self.base = np.log10((totals[0] + 0.5) / (tokens + 0.5 * (types + 1)))
        chance = [10.0 ** self.base]
        #: The entry without the n-gram's first word; -1 is the empty state.
        self.shorter = [np.full(len(known[0][0]), -1)]
        for n in range(1, len(grams)):
            at = np.flatnonzero(grams[n][1])[known[n][1]]
            last = np.searchsorted(known[n - 1][0], grams[n - 1][0][at])
            context = np.searchsorted(known[n - 1][0], grams[n - 1][0][at - 1])
            chance.append((totals[n] + prior * chance[-1][last]) / (totals[n - 1][context] + prior))
            self.shorter.append(last + heads[n - 1])
        self.keys = [k for k, _ in known]
        self.heads = heads
        self.names = np.concatenate(self.keys)
        self.seen = np.concatenate(totals) > 0
        self.arc = np.log10(np.concatenate(chance))
        self.failure = np.log10(prior / (np.concatenate(totals) + prior))
        self.shorter = np.concatenate(self.shorter)

    def step(self, state: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Read one word in every lane: the next states, and the log-probabilities of the words."""
        score, following = np.zeros(len(word)), np.full(len(word), -1)
        state, waiting = state.copy(), np.arange(len(word))
        for n in range(len(self.keys), 1, -1):  # states of n - 1 words, the longest first
            here = waiting[(state[waiting] >= self.heads[n - 2]) & (state[waiting] < self.heads[n - 1])]
            if not len(here) or not len(self.keys[n - 1]):
                arcs, found = np.zeros(len(here), np.int64), np.zeros(len(here), bool)
            else:
                wanted = wordhash.join_hashes(self.names[state[here]], word[here])
                arcs = np.minimum(np.searchsorted(self.keys[n - 1], wanted), len(self.keys[n - 1]) - 1)
                found = self.keys[n - 1][arcs] == wanted
                arcs = arcs + self.heads[n - 1]
                found &= self.seen[arcs]
            score[here[found]] += self.arc[arcs[found]]
            following[here[found]] = arcs[found] if n < len(self.keys) else self.shorter[arcs[found]]
            failed = here[~found]
            score[failed] += self.failure[state[failed]]
            state[failed] = self.shorter[state[failed]]
            done = np.zeros(len(word), bool)
            done[here[found]] = True
            waiting = waiting[~done[waiting]]
        arcs = np.searchsorted(self.keys[0], word[waiting])
        score[waiting] += self.arc[arcs]
        following[waiting] = np.where(self.seen[arcs], arcs, -1) if len(self.keys) > 1 else -1
        return following, score


def traverse(automaton: Automaton, tokens: np.ndarray, starts: np.ndarray, order: int) -> np.ndarray:
    """The log-probability of every token.

    Texts advance side by side, one token a step.  Long ones are cut into lanes that
    start ``order - 1`` tokens early, after which the state no longer depends on
    what came before.
    """
    scores = np.zeros(len(tokens))
    cuts = [np.arange(a, b, LANE) for a, b in zip(starts[:-1], starts[1:])]
    begin = np.concatenate(cuts) if cuts else np.zeros(0, np.int64)
    text = np.repeat(np.arange(len(cuts)), [len(c) for c in cuts])
    end = np.minimum(begin + LANE, starts[1:][text])
    at = np.maximum(begin - (order - 1), starts[:-1][text])
    state = np.full(len(begin), -1)
    while len(at):
        state, score = automaton.step(state, tokens[at])
        counts = at >= begin
        scores[at[counts]] = score[counts]
        at = at + 1
        live = at < end
        at, begin, end, state = at[live], begin[live], end[live], state[live]
    return scores


def _scores(docs: pa.Table, answers: pa.Table, order: int, prior: float) -> pa.Table:
    """Score the texts of one chunk."""
    tokens, starts = _tokens(docs["text"])
    order_of = np.lexsort((answers["shard"].to_numpy(), answers["n"].to_numpy()))
    answers = answers.take(pa.array(order_of))
    level = answers["n"].to_numpy()
    blobs = answers["totals"].to_pylist()
    totals = [np.frombuffer(b"".join(blobs[i] for i in np.flatnonzero(level == n)), "<i8") for n in range(1, order + 1)]
    n_tokens = int(answers["tokens"].to_numpy()[level == 1].sum())
    types = int(answers["types"].to_numpy()[level == 1].sum())
    automaton = Automaton(_grams(tokens, starts, order), totals, n_tokens, types, prior)
    entry = np.searchsorted(automaton.keys[0], tokens)
    heads = starts[:-1]
    return pa.table({
        "doc_id": docs["doc_id"], "n_tokens": pa.array(np.diff(starts), pa.int64()),
        "n_known": pa.array(np.add.reduceat(automaton.seen[entry].astype(np.int64), heads)),
        "train_tokens": pa.array([n_tokens] * len(docs), pa.int64()),
        "base_score": pa.array(np.add.reduceat(automaton.base[entry], heads)),
        "score": pa.array(np.add.reduceat(traverse(automaton, tokens, starts, order), heads)),
        "train": docs["train"]})


def score_documents(docs: DataFrame, train: Column, order: int = ORDER, prior: float = PRIOR) -> DataFrame:
    """Score every document with a model learned from those where ``train`` holds.

    Returns one row per row of ``docs``: ``doc_id``, ``n_tokens`` (words and one end
    token), ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (sum of
    smoothed single-word log10 probabilities), ``score`` (log10 probability under the
    n-gram model) and ``train``.

    * A NULL or blank text is one end token.
    * A ``train`` of NULL counts as false; without training texts all words are unseen.
    * Repeated rows are scored, and counted in training, one by one.
    * An empty table gives an empty result.

    The number of chunks and shards is ``spark.sql.shuffle.partitions``; set it so that
    the text of one chunk is some tens of MB.
    """
    chunks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.pmod(F.xxhash64("doc_id"), F.lit(chunks)).alias("chunk"), F.col("doc_id").cast("bigint").alias("doc_id"),
                        "text", F.coalesce(train, F.lit(False)).alias("train"))

    def request(table: pa.Table) -> pa.Table:
        return _requests(table, chunks, order)

    requests = texts.groupBy("chunk").applyInArrow(request, "chunk bigint, n int, shard int, grams binary, counts binary")
    answers = requests.groupBy("n", "shard").applyInArrow(
        _totals, "chunk bigint, n int, shard int, totals binary, tokens bigint, types bigint")

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        return _scores(left, right, order, prior)

    return texts.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        score, "doc_id bigint, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double, train boolean")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the documents table; a fifth of the documents, by checksum of their id, is held out of training."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 1
    return score_documents(docs, ~held_out).select(
        "doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
