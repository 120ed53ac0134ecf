"""Byte-level BPE encoding and decoding by replaying the merges over a whole vocabulary.

Texts are cut into pieces by the tokenizer's split pattern. Every different piece of a
batch is laid out once in one long row of byte tokens, with an index from each
mergeable token pair, by the rank of its merge, to its positions. The merges are then applied in rank order, each
to all positions of its pair at once; a merge changes only the pairs of its direct
neighbours, which move in the index. Documents then look up the ids of their pieces.
"""

from __future__ import annotations

import base64
import heapq
import os
import uuid
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from eventide.llm.common import list_array, prepare_workers

SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"""
                 r"""|\s+(?!\S)|\s+""")
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
#: Texts encoded at a time, and words in each of two generations remembered, per worker.
SLICE = 512
MOST_KNOWN = 500_000
#: Characters whose merges are replayed together; a longer piece goes by itself.
REPLAY_CHARS = 1 << 18
NO_PAIR = 1 << 40
#: Stands where no token is; above every rank.
BORDER = (1 << 20) - 1


def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to rank, from a file with a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def default_ranks_path() -> str:
    """The multilingual ranks in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


class Merges:
    """Every pair of tokens that merges, as one number, with the rank of the merge."""

    STEP = 1 << 20

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.single = [ranks[bytes([b])] for b in range(256)]
        self.pairs: dict[int, int] = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    self.pairs[left * self.STEP + right] = rank
        self.keys = np.array(sorted(self.pairs), dtype=np.int64)
        self.values = np.array([self.pairs[k] for k in self.keys.tolist()], dtype=np.int64)

    def look_up(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of many pairs; ``NO_PAIR`` where two tokens never merge."""
        wanted = left * self.STEP + right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.values[at], NO_PAIR)


def replay_merges(pieces: list[bytes], merges: Merges) -> list[bytes]:
    """The packed token ids of every piece.

    A piece that is a token itself keeps that one id. All others are merged together:
    within a piece the pair of lowest rank merges first, the leftmost one of equals. When
    a merge makes a pair of lower rank than its own, that rank is taken up again before
    the positions still waiting.
    """
    found = [np.int32(merges.ranks[p]).tobytes() if p in merges.ranks else b"" for p in pieces]
    unmerged = [i for i, p in enumerate(pieces) if p and not found[i]]
    if not unmerged:
        return found
    # A border token stands after every piece; no pair with it merges.
    row = np.frombuffer(b"".join([pieces[i] + b"\0" for i in unmerged]), dtype=np.uint8)
    borders = np.cumsum([len(pieces[i]) + 1 for i in unmerged]) - 1
    row = np.array(merges.single, dtype=np.int64)[row]
    row[borders] = BORDER
    pair_ranks = np.append(merges.look_up(row[:-1], row[1:]), NO_PAIR)
    by_rank = np.argsort(pair_ranks, kind="stable")[:np.count_nonzero(pair_ranks < NO_PAIR)]
    ranks, begins = np.unique(pair_ranks[by_rank], return_index=True)
    index = {rank: places.tolist()
             for rank, places in zip(ranks.tolist(), np.split(by_rank, begins[1:]))}
    due = list(index)

    tokens, rank_at = row.tolist(), pair_ranks.tolist()
    after, before = list(range(1, len(row) + 1)), list(range(-1, len(row)))
    pair, step = merges.pairs.get, merges.STEP
    while due:
        rank = heapq.heappop(due)
        places = sorted(index.pop(rank))
        for k, at in enumerate(places):
            if rank_at[at] != rank:
                continue
            gone, left = after[at], before[at]
            right = after[at] = after[gone]
            before[right] = at
            tokens[at], tokens[gone], rank_at[gone] = rank, BORDER, NO_PAIR
            rank_at[left] = rank_before = pair(tokens[left] * step + rank, NO_PAIR)
            if rank_before != NO_PAIR:
                if rank_before in index:
                    index[rank_before].append(left)
                else:
                    index[rank_before] = [left]
                    heapq.heappush(due, rank_before)
            rank_at[at] = rank_after = pair(rank * step + tokens[right], NO_PAIR)
            if rank_after != NO_PAIR:
                if rank_after in index:
                    index[rank_after].append(at)
                else:
                    index[rank_after] = [at]
                    heapq.heappush(due, rank_after)
            if (rank_before < rank or rank_after < rank) and k + 1 < len(places):
                if rank not in index:
                    heapq.heappush(due, rank)
                index.setdefault(rank, []).extend(places[k + 1:])
                break
    row = np.array(tokens)
    kept = row != BORDER
    packed = row[kept].astype(np.int32).tobytes()
    stops = (4 * np.cumsum(kept)[borders]).tolist()
    for i, start, stop in zip(unmerged, [0, *stops], stops):
        found[i] = packed[start:stop]
    return found


class Encoder:
    """Encodes texts in one Python worker and remembers the words it has met.

    A word here is what lies between single spaces. The split pattern puts the space
    before a word into the word's first piece and never joins what the space separates,
    so a word has the same ids wherever it follows a space. Texts with other white space
    after a space are cut by the pattern as a whole. When many words are known they become
    the older generation, from which only words that are met again come back.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> None:
        self.merges = Merges(ranks)
        self.pattern = regex.compile(pattern)
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def ids_of(self, parts: list[str]) -> list[bytes]:
        """Packed ids of some texts, each cut by the pattern."""
        cut = [self.pattern.findall(p) for p in parts]
        ids = {p: self.known.get(p[1:]) if p[0] == " " else None for found in cut for p in found}
        group, size = [], 0
        for piece in [p for p, packed in ids.items() if packed is None] + [None]:
            if group and (piece is None or size > REPLAY_CHARS):
                ids.update(zip(group, replay_merges([p.encode() for p in group], self.merges)))
                group, size = [], 0
            if piece is not None:
                group.append(piece)
                size += len(piece)
        # White space is not a word: how the pattern cuts it depends on what follows.
        self.known.update((p[1:], packed) for p, packed in ids.items()
                          if p[0] == " " and not p.isspace())
        return [b"".join([ids[p] for p in found]) for found in cut]

    def encode(self, texts: pa.Array) -> pa.Array:
        """One list of token ids per text."""
        packed: list[bytes] = []
        for at in range(0, len(texts), SLICE):
            whole = texts[at:at + SLICE].to_pylist()
            words = [t.split(" ") for t in whole]
            firsts = self.ids_of([rest.pop(0) for rest in words])
            if len(self.known) > MOST_KNOWN:
                self.known, self.older = {}, self.known
            new = set(chain.from_iterable(words)).difference(self.known)
            met_again = new & self.older.keys()
            self.known.update((w, self.older[w]) for w in met_again)
            new = [w for w in new - met_again if w and not w[0].isspace()]
            self.known.update(zip(new, self.ids_of([" " + w for w in new])))
            for text, rest, first in zip(whole, words, firsts):
                try:
                    packed.append(first + b"".join(map(self.known.__getitem__, rest)))
                except KeyError:
                    packed += self.ids_of([text])
        ids = np.frombuffer(b"".join(packed), dtype=np.int32)
        return list_array(pa.array(ids), [len(p) // 4 for p in packed])


#: Encoders of this Python worker, by the key of the shared ranks.
_encoders: dict[str, Encoder] = {}
#: Likewise, the bytes of each token id.
_tokens: dict[str, dict[int, bytes]] = {}


class SharedRanks:
    """A rank file, whose size the vocabulary bounds, sent to every executor once."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        prepare_workers(spark)
        self.key = uuid.uuid4().hex
        self.sent = spark.sparkContext.broadcast(load_ranks(path))


def encode(text: Column, ranks: SharedRanks) -> Column:
    """Token ids of a text, without special tokens; null and empty texts have none."""
    key, sent = ranks.key, ranks.sent

    def ids(texts: pa.Array) -> pa.Array:
        if key not in _encoders:
            _encoders[key] = Encoder(sent.value)
        return _encoders[key].encode(texts)

    return F.arrow_udf(ids, "array<int>")(F.coalesce(text, F.lit("")))


def decode(ids: Column, ranks: SharedRanks) -> Column:
    """The bytes that token ids stand for; null lists count as empty."""
    key, sent = ranks.key, ranks.sent

    def texts(lists: pa.Array) -> pa.Array:
        if key not in _tokens:
            _tokens[key] = {rank: token for token, rank in sent.value.items()}
        token_of = _tokens[key].__getitem__
        return pa.array([b"".join(map(token_of, row.values.to_numpy().tolist()))
                         for row in lists], pa.binary())

    return F.arrow_udf(texts, "binary")(F.coalesce(ids, F.array().cast("array<int>")))
