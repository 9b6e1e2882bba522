"""Byte-level BPE encoding and decoding by dynamic programming over prefixes.

A token sequence is the BPE encoding of its bytes exactly when every token, and every pair of
neighbours, is the encoding of its own bytes.  So each prefix of a piece of text has one valid last
token: the token that ends there, encodes itself, and fits the last token of the shorter prefix
before it.  A table of these last tokens gives the encoding of every prefix at once.  Appending
bytes extends the table without touching it, and an edit keeps the table up to the edit.

Text is first split into pieces by the vocabulary's pattern; tokens never cross pieces.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable
from functools import lru_cache, partial

import ahocorasick
import numpy as np
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.llm.texts import map_texts, read_documents

#: How the vocabulary's texts are split into pieces.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters from its start that decide a piece, however short it is ("'re" against "'").
LOOKAHEAD = 3
LONE_BLANK = re.compile(r"(?<=\S) (?=\S)")
VOCABULARY = "byte_bpe_50k.tiktoken"
#: Entries after which a memory puts its old ones aside; it holds twice as many at most.
REMEMBERED = 300_000
#: Longer strings are made anew each time, so the memory is bounded in bytes too.
LONGEST_REMEMBERED = 48


class Remembered(dict):
    """What a function makes of a key, made when first asked for.

    A full memory puts its entries aside.  Those asked for again come back, the others go when it is
    next full, so common entries stay.
    """

    def __init__(self, make: Callable):
        self.make, self.aside = make, {}

    def __missing__(self, key):
        made = self.aside.get(key)
        if made is None:
            made = self.make(key)
            if isinstance(key, str) and len(key) > LONGEST_REMEMBERED:
                return made
        if len(self) >= REMEMBERED:
            self.aside = dict(self)
            self.clear()
        self[key] = made
        return made


def packed(ids: list[int]) -> bytes:
    return b"".join([i.to_bytes(4, "little") for i in ids])


def unpacked(ids: bytes) -> np.ndarray:
    return np.frombuffer(ids, "<u4")


class PrefixCoder:
    """Encoder and decoder for one vocabulary of ranked byte strings."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.ranks = ranks
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        self.size = max(ranks.values()) + 1
        self.longest = max(map(len, ranks))
        # the two tokens that each token is merged from, and the token that each such pair makes
        self.left, self.right, self.joined = {}, {}, {}
        self.endings = ahocorasick.Automaton()  # finds the tokens that end at each byte; bytes stand as Latin-1 characters
        for token, rank in ranks.items():
            halves = self.merged(token, rank)
            if len(halves) > 2:
                continue  # no merges lead to this token
            self.left[rank], self.right[rank] = halves[0], halves[-1]
            if len(halves) == 2:
                self.joined[halves[0] * self.size + halves[1]] = rank
            self.endings.add_word(token.decode("latin-1"), (rank, len(token)))
        self.endings.make_automaton()
        self.pattern = regex.compile(pattern)
        self.split = self.pattern.findall
        self.fits = Remembered(self.fit)
        self.pieces = Remembered(lambda piece: packed(self.encode_piece(piece.encode())))
        self.words = Remembered(lambda word: self.join_pieces(" " + word))

    def merged(self, data: bytes, below: int) -> list[int]:
        """The encoding of a few bytes by merges ranked below a number: the best-ranked neighbours join until none can."""
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(a + b, below), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank >= below:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[p] for p in parts]

    def fit(self, pair: int) -> bool:
        """Whether two tokens stay as they are when they stand side by side.

        The pair is one number: the second token, plus ``size`` times one more than the first; 0 there is
        the start.  The merges next to the border are undone, the latest first.  If the tokens then at the
        border make one that ranks before the merge just undone, it would have come first.
        """
        last, token = divmod(pair, self.size)
        if not last:
            return True
        last, limit = last - 1, self.size
        while self.joined.get(last * self.size + token, limit) >= limit:
            undo_last = last > token
            for _ in range(2):
                if undo_last and self.right[last] != last:
                    limit, last = last, self.right[last]
                    break
                # of equal merges, the left one comes first
                if not undo_last and self.left[token] != token:
                    limit, token = token + 1, self.left[token]
                    break
                undo_last = not undo_last
            else:
                return True
        return False

    def last_tokens(self, piece: bytes, known: list[int] | None = None) -> list[int]:
        """For each prefix of a piece, the last token of its encoding, after a leading -1.

        ``known`` is the table of a shorter prefix; it is extended, not computed again.
        """
        table = list(known or [-1])
        at = len(table) - 1
        fits, size = self.fits, self.size
        for end, (token, width) in self.endings.iter(piece.decode("latin-1"), max(0, at + 1 - self.longest)):
            if end == at:
                last = table[end + 1 - width]
                if fits[(last + 1) * size + token]:
                    table.append(token)
                    at += 1
        if at < len(piece):
            raise ValueError(f"the vocabulary cannot encode {piece[: at + 1][-20:]!r}")
        return table

    def encode_piece(self, piece: bytes) -> list[int]:
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        table, end, ids = self.last_tokens(piece), len(piece), []
        while end:
            ids.append(table[end])
            end -= len(self.bytes_of[table[end]])
        return ids[::-1]

    def join_pieces(self, text: str) -> bytes:
        return b"".join(map(self.pieces.__getitem__, self.split(text)))

    def encode_packed(self, text: str) -> bytes:
        """The ids of a text.  A lone blank between other characters always starts a piece, so the
        stretches from one to the next are encoded, and remembered, by themselves."""
        first, *words = LONE_BLANK.split(text)
        return self.join_pieces(first) + b"".join(map(self.words.__getitem__, words))

    def encode(self, text: str) -> list[int]:
        return unpacked(self.encode_packed(text)).tolist()

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, ids))

    def edit(self, text: str, ids: list[int], start: int, end: int, new: str) -> tuple[str, list[int]]:
        """A text with [start, end) replaced, and its ids, encoding again only the pieces near the edit.

        With start = end = len(text) this is an append.  Pieces before the edit stay when the
        pattern did not look at the edit to end them.  After it, old pieces are taken up again where
        an old and a new piece start at the same character.
        """
        changed, moved = text[:start] + new + text[end:], len(new) - (end - start)
        first_id, place, count = {}, 0, 0
        again = kept = 0  # where pieces are encoded again, and the ids before that
        for piece in self.split(text):
            first_id[place] = count
            # white space gives its last character to a word that follows, which the pattern looks for
            if max(place + len(piece) + 1, place + LOOKAHEAD - 1) < start:
                again, kept = place + len(piece), count + len(self.pieces[piece]) // 4
            place, count = place + len(piece), count + len(self.pieces[piece]) // 4
        made = [ids[:kept]]
        for match in self.pattern.finditer(changed, again):
            before = match.start() - moved
            if before >= end and before in first_id:
                made.append(ids[first_id[before] :])
                break
            made.append(unpacked(self.pieces[match[0]]).tolist())
        return changed, [i for part in made for i in part]


def read_ranks(tokenizer_dir: str | None = None, vocabulary: str = VOCABULARY) -> bytes:
    """A vocabulary file from a folder on the driver, by default the one in TOKENIZER_DIR."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], vocabulary), "rb") as file:
        return file.read()


@lru_cache(maxsize=1)
def coder_for(ranks: bytes) -> PrefixCoder:
    """The coder of a vocabulary file; a worker keeps it, and what it remembers, over its tasks."""
    return PrefixCoder({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())})


def _encoder(ranks: Broadcast) -> Callable[[list[bytes]], tuple]:
    coder = coder_for(ranks.value)
    return lambda texts: ([unpacked(coder.encode_packed(t.decode())) for t in texts],)


def _round_trip(ranks: Broadcast) -> Callable[[list[bytes]], tuple]:
    coder = coder_for(ranks.value)

    def answer(texts: list[bytes]) -> tuple[list[bytes], list[bytes]]:
        ids = [coder.encode_packed(t.decode()) for t in texts]
        return ids, [coder.decode(unpacked(i).tolist()) for i in ids]

    return answer


def encode(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """(doc_id, token_ids) for every document; a null or empty text has no tokens."""
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(tokenizer_dir))
    return map_texts(docs, partial(_encoder, ranks), {"token_ids": "array<int>"})


def round_trip(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """(doc_id, ids, decoded): ids as little-endian 32-bit integers, and the bytes they decode to."""
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(tokenizer_dir))
    return map_texts(docs, partial(_round_trip, ranks), {"ids": "binary", "decoded": "binary"})


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's number of tokens, with digests of its ids and of the text they decode to."""
    coded = round_trip(read_documents(spark, sf_dir))
    return coded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
