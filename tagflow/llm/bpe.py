"""Byte-level BPE as a finite-state transducer, and streaming decode.

The transducer's states are tokens: being in a state means that its token was
the last one chosen. An arc leads to another token only if merging the bytes of
both would give the same two, and a sequence in which every step is such an arc
is the encoding; there is exactly one. Arcs are worked out when first needed and
kept. In a short piece the encoder takes the longest token that an arc allows; when
the bytes ahead show that no way leads on, it undoes that choice and never comes
back to the same end. In a long one it follows the encodings of all beginnings that
a later token could still build on, and gives out the tokens that these share. So
the lookahead is bounded, and time is in proportion to length.
"""

from __future__ import annotations

import base64
import codecs
import hashlib
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import batched

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tagflow.llm.arrow import with_text_columns
from tagflow.sources.tables import read_table

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
# Splits a text into the pieces that are encoded one by one.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Unicode white space, as a character class.
WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Words and arcs that a worker keeps from before and has met since; of the words,
# those met again stay.
MAX_KEPT = 300_000
# Bytes of a piece that is encoded in one go.
SHORT_PIECE = 256


def read_ranks(path: str) -> bytes:
    """The rank file's content; it is read where the job is started and sent to
    the tasks."""
    with open(path, "rb") as f:
        return f.read()


def vocabulary_path(name: str = VOCABULARY) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes to id, from lines of base64 text and rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


class Transducer:
    """Encodes byte strings by the ranks of a vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        # Length of the longest token that begins with some four bytes.
        self.longest: dict[bytes, int] = {}
        # The same for tokens that end with them.
        self.longest_before: dict[bytes, int] = {}
        for token in ranks:
            self.longest[token[:4]] = max(len(token), self.longest.get(token[:4], 0))
            self.longest_before[token[-4:]] = max(len(token), self.longest_before.get(token[-4:], 0))
        self.reach = max(map(len, ranks))
        self.edges: dict[tuple[bytes, int], list[tuple[bytes, float]]] = {}
        self.arcs: dict[tuple[bytes, bytes], bool] = {}

    def _edge(self, token: bytes, side: int) -> list[tuple[bytes, float]]:
        """The parts that stand at the left (0) or right (-1) end of a token
        while it is merged from bytes, each with the rank of the merge that
        takes it up. Empty if merging does not give the token."""
        known = self.edges.get((token, side))
        if known is None:
            known, parts = [], [token[i : i + 1] for i in range(len(token))]
            while len(parts) > 1:
                rank, i = min((self.ranks.get(a + b, 1 << 60), i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
                if rank == 1 << 60:
                    break
                if i == (0 if side == 0 else len(parts) - 2):
                    known.append((parts[side], rank))
                parts[i : i + 2] = [parts[i] + parts[i + 1]]
            known = [*known, (token, float("inf"))] if len(parts) == 1 else []
            self.edges[token, side] = known
        return known

    def _arc(self, before: bytes, token: bytes) -> bool:
        """Whether the transducer may go from one token to another: no merge
        across their border comes before those inside them. Of equal ranks the
        leftmost merge comes first."""
        right = self._edge(token, 0)
        allowed = bool(right)
        for a, taken_a in self._edge(before, -1) if before else ():
            for b, taken_b in right:
                across = self.ranks.get(a + b)
                if across is not None and across < taken_a and across <= taken_b:
                    allowed = False
        if len(self.arcs) > MAX_KEPT:
            self.arcs.clear()
        self.arcs[before, token] = allowed
        return allowed

    def encode(self, piece: bytes) -> list[int]:
        """Token ids of one piece. A piece that is a token is that token."""
        ranks, arcs, longest = self.ranks, self.arcs, self.longest
        if piece in ranks:
            return [ranks[piece]]
        if len(piece) > SHORT_PIECE:
            return [ranks[token] for token in self.stream(piece)]
        held: list[bytes] = []  # tokens up to `at`
        dead: set[int] = set()  # ends from which no way leads on
        at, before, reach, end = 0, b"", 0, len(piece)
        while at < end:
            token = piece[at : at + (reach or longest.get(piece[at : at + 4], 3))]
            while token:
                if token in ranks:
                    allowed = arcs.get((before, token))
                    if (allowed or allowed is None and self._arc(before, token)) and not (dead and at + len(token) in dead):
                        break
                token = token[:-1]
            if token:
                held.append(token)
                at, before, reach = at + len(token), token, 0
            elif held:
                # Undo the last token and look for a shorter one.
                dead.add(at)
                while held and len(held[-1]) == 1:
                    at -= 1
                    dead.add(at)
                    held.pop()
                token = held.pop()
                at, before, reach = at - len(token), held[-1] if held else b"", len(token) - 1
            else:
                raise ValueError("the vocabulary lacks a token for a byte")
        return [ranks[token] for token in held]

    def stream(self, piece: bytes) -> Iterator[bytes]:
        """The tokens of a long piece, each once no byte to come can change it.

        A token that is still to come begins at most `reach` bytes back. What the
        encodings up to each of these places have in common is settled."""
        last, settled = {0: b""}, 0  # the last token of the encoding up to each place

        def tokens(begin: int, end: int) -> list[bytes]:
            found = []
            while end > begin:
                found.append(last[end])
                end -= len(last[end])
            return found[::-1]

        for end in range(1, len(piece) + 1):
            longest = self.longest_before.get(piece[max(0, end - 4) : end], 3)
            for begin in range(max(settled, end - longest), end):
                token = piece[begin:end]
                if token in self.ranks:
                    before = last[begin]
                    allowed = self.arcs.get((before, token))
                    if allowed or allowed is None and self._arc(before, token):
                        last[end] = token
                        break
            else:
                raise ValueError("the vocabulary lacks a token for a byte")
            if end % (2 * self.reach) == 0:
                open_at = set(range(max(settled, end - self.reach), end + 1))
                while len(open_at) > 1:
                    latest = max(open_at)
                    open_at.remove(latest)
                    open_at.add(latest - len(last[latest]))
                common = open_at.pop()
                yield from tokens(settled, common)
                last, settled = {k: t for k, t in last.items() if k >= common}, common
        yield from tokens(settled, len(piece))


class Encoder(dict):
    """Encodes texts. Maps each word met, with the space before it, to its ids
    as unsigned 32-bit integers; pieces never reach beyond it."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.met_before: dict[str, bytes] = {}
        self.transducer = Transducer(ranks)
        self.pieces = regex.compile(SPLIT_PATTERN).findall
        self.words = re.compile(f" ?[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+(?![^{WHITE_SPACE}])|[{WHITE_SPACE}]+").findall

    def __missing__(self, word: str) -> bytes:
        ids = self.met_before.get(word)
        if ids is None:
            # Letters are one piece, with or without the space before them.
            letters = word.isascii() and word.removeprefix(" ").isalpha()
            pieces = [word] if letters else self.pieces(word)
            if len(pieces) == 1:
                ids = array("I", self.transducer.encode(word.encode())).tobytes()
            else:
                ids = b"".join([self[piece] for piece in pieces])
        if len(word) < 64:
            if len(self) >= MAX_KEPT:
                self.met_before = dict(self)
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.__getitem__, self.words(text))), np.uint32)


@lru_cache(maxsize=1)
def worker_encoder(content: bytes) -> Encoder:
    """The encoder of a rank file's content. A worker that runs several tasks keeps
    it, with the words it has met."""
    return Encoder(parse_ranks(content))


def decode_stream(ids: Iterable[int], tokens: dict[int, bytes], run: int = 4096) -> Iterator[str]:
    """Text of a stream of ids, as it becomes complete.

    A character may be spread over tokens: the incremental UTF-8 decoder keeps
    its first bytes until the rest has come. Bytes that are not UTF-8 become
    U+FFFD."""
    decoder = codecs.getincrementaldecoder("utf-8")("replace")
    for some in batched(ids, run):
        yield decoder.decode(b"".join(map(tokens.__getitem__, some)))
    yield decoder.decode(b"", final=True)


def with_token_ids(docs: DataFrame, vocabulary: str, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """`docs` with token_ids, the ids of the whole text; null and empty texts
    have none. A column of that name is replaced."""
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(vocabulary))

    def open_task():
        encoder = worker_encoder(ranks.value)

        def compute(texts: pa.Array) -> list[pa.Array]:
            ids = [encoder.encode(t or "") for t in texts.to_pylist()]
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            return [pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids).astype(np.int32)))]

        return compute

    return with_text_columns(docs, text_col, T.StructType([T.StructField("token_ids", T.ArrayType(T.IntegerType(), False))]), open_task, keep)


def encoding_digests(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: n_tokens, the SHA-256 of its ids as little-endian unsigned
    32-bit integers, and that of the text decoded from them."""
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(vocabulary))
    fields = T.StructType([T.StructField("n_tokens", T.LongType()), T.StructField("ids_sha256", T.StringType()), T.StructField("decoded_sha256", T.StringType())])

    def open_task():
        encoder = worker_encoder(ranks.value)
        tokens = {i: t for t, i in encoder.transducer.ranks.items()}

        def compute(texts: pa.Array) -> list[pa.Array]:
            rows = []
            for text in texts.to_pylist():
                ids = encoder.encode(text or "")
                decoded = hashlib.sha256()
                for part in decode_stream(ids.tolist(), tokens):
                    decoded.update(part.encode())
                rows.append((len(ids), hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest(), decoded.hexdigest()))
            return [pa.array(column) for column in zip(*rows, strict=True)]

        return compute

    return with_text_columns(docs, text_col, fields, open_task, keep=[id_col])


def byte_bpe_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document; equal digests of text and decoded text
    show that nothing was lost."""
    return encoding_digests(read_table(spark, data_dir, "documents"), vocabulary_path())
