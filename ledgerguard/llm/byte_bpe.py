"""Byte-level BPE encoding and decoding by replaying merges over a vocabulary of pieces."""

from __future__ import annotations

import base64
import functools
import heapq
from array import array
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerguard.llm.word_tokens import tokenizer_file
from ledgerguard.llm.words import text_slices

BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
#: How these vocabularies cut a text into pieces before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
KEPT_PIECES = 1_000_000
REPLAY_BYTES = 1 << 21


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks (which are their ids) from a rank file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}


def merge_table(ranks: dict[bytes, int]) -> dict[int, int]:
    """For each pair of ids that may merge (the left one shifted by 32 bits), the id they become."""
    return {
        left << 32 | right: rank
        for token, rank in ranks.items()
        for cut in range(1, len(token))
        if (left := ranks.get(token[:cut])) is not None and (right := ranks.get(token[cut:])) is not None
    }


def replay_merges(pieces: list[bytes], ranks: dict[bytes, int], merges: dict[int, int]) -> list[list[int]]:
    """Encode all pieces together, one merge after the other in order of rank.

    ``places`` is an inverted index: for each rank, the positions where two
    neighbours would merge into that token.  Applying a merge touches only the
    pairs with the tokens beside it.  Should one of these rank before the merge
    in hand, that one comes first and the rest of the positions wait, so every
    piece sees its merges in the order in which it would alone.
    """
    single = [ranks.get(bytes([b])) for b in range(256)]
    look, gone = merges.get, -1
    tokens: list[int] = []
    starts = []
    for piece in pieces:
        starts.append(len(tokens))
        tokens += [ranks[piece]] if piece in ranks else map(single.__getitem__, piece)
        tokens.append(gone)  # a wall that nothing merges with
    starts.append(len(tokens))
    after, before = list(range(1, len(tokens) + 1)), list(range(-1, len(tokens) - 1))
    places: defaultdict[int, list[int]] = defaultdict(list)
    for left, (a, b) in enumerate(zip(tokens, tokens[1:])):
        if a >= 0 <= b and (rank := look(a << 32 | b)) is not None:
            places[rank].append(left)
    queue = list(places)
    heapq.heapify(queue)
    while queue:
        rank = heapq.heappop(queue)
        spots = places.pop(rank, ())
        if len(spots) > 1:
            spots.sort()
        for n, left in enumerate(spots):
            right = after[left]
            a, b = tokens[left], tokens[right]
            if a < 0 or b < 0 or look(a << 32 | b) != rank:
                continue  # an earlier merge took one of the two
            tokens[left], tokens[right] = rank, gone
            after[left] = right = after[right]
            before[right] = left
            sooner = False
            if (a := tokens[before[left]]) >= 0 and (new := look(a << 32 | rank)) is not None:
                if new not in places:
                    heapq.heappush(queue, new)
                places[new].append(before[left])
                sooner = new <= rank
            if (b := tokens[right]) >= 0 and (new := look(rank << 32 | b)) is not None:
                if new not in places:
                    heapq.heappush(queue, new)
                places[new].append(left)
                sooner |= new <= rank
            if sooner:
                places[rank] += spots[n + 1 :]
                heapq.heappush(queue, rank)
                break
    return [[t for t in tokens[a:b] if t >= 0] for a, b in zip(starts, starts[1:])]


class ByteTokenizer:
    """Encodes texts with the ranks at ``path``; keeps the ids of pieces it has met."""

    def __init__(self, path: str):
        self.ranks = read_ranks(path)
        self.merges = merge_table(self.ranks)
        self.split = regex.compile(SPLIT).findall
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian signed 32-bit integers."""
        if len(self.known) > KEPT_PIECES:
            self.known = {}
        split = [self.split(t) for t in texts]
        new = list(set(chain.from_iterable(split)) - self.known.keys())
        ids = replay_merges([p.encode() for p in new], self.ranks, self.merges)
        self.known.update(zip(new, (array("i", i).tobytes() for i in ids)))
        return [b"".join(map(self.known.__getitem__, pieces)) for pieces in split]


@functools.lru_cache(maxsize=2)
def byte_tokenizer(path: str) -> ByteTokenizer:
    """One tokenizer per worker process and file."""
    return ByteTokenizer(path)


@functools.lru_cache(maxsize=2)
def token_bytes(path: str) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all tokens in order of id, and where each token's end."""
    tokens = {rank: token for token, rank in read_ranks(path).items()}
    spelled = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
    return np.frombuffer(b"".join(spelled), np.uint8), np.concatenate([[0], np.cumsum([len(t) for t in spelled])])


def encode_texts(docs: DataFrame, ranks: str) -> DataFrame:
    """``doc_id`` and ``ids`` (array of int) of every document, without special tokens.

    The pieces of several megabytes of text form one vocabulary, over which
    the merges are replayed once; each text then looks its pieces up.  A NULL or
    empty text has no ids.  Every row is encoded, repeated ones included.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_slices(batch.column(1), REPLAY_BYTES):
                raw, ends = data.tobytes(), offsets.tolist()
                ids = byte_tokenizer(ranks).encode([raw[a:b].decode() for a, b in zip(ends, ends[1:])])
                bounds = np.cumsum([0, *(len(i) // 4 for i in ids)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.frombuffer(b"".join(ids), "<i4")))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(ids)), lists], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, ranks: str) -> DataFrame:
    """Add ``decoded``, the bytes that ``ids`` stand for."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelled, ends = token_bytes(ranks)
        for batch in batches:
            for part in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
                lists = part.column("ids")
                ids = lists.flatten().to_numpy()
                sizes = ends[ids + 1] - ends[ids]
                before = np.concatenate([[0], np.cumsum(sizes)])
                text = spelled[np.repeat(ends[ids] - before[:-1], sizes) + np.arange(before[-1])].tobytes()
                cuts = before[np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy())])]
                decoded = pa.array([text[a:b] for a, b in zip(cuts, cuts[1:])], pa.binary())
                yield pa.RecordBatch.from_arrays([*part.columns, decoded], [*part.schema.names, "decoded"])

    kinds = ", ".join(f"`{name}` {kind}" for name, kind in encoded.dtypes)
    return encoded.mapInArrow(decode, f"{kinds}, decoded binary")


def encode_and_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of the ids and of the text decoded from them, per document."""
    ranks = tokenizer_file(BYTE_RANKS)
    encoded = encode_texts(spark.read.parquet(f"{data_dir}/documents.parquet"), ranks)
    return decode_ids(encoded, ranks).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
