"""Aligns the tokens of two tokenizers over the same text and counts which ones meet.

Both token sequences are laid over the bytes of a text. Where tokens of both end at the same byte,
the text falls into groups; inside a group every pair of tokens that share a byte is a link. A link
counts by the number of documents that hold its pair of ids.

Most links join ids with the same bytes. For those an identity map from the first vocabulary to
the second is computed once, and their documents are counted in vectors as long as the
vocabulary. Only the other pairs are counted by an exchange.

Neither tokenizer joins a character with a blank after it, so texts are cut there, and each piece
is encoded once for all its occurrences within a task.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.session import cut

TOUCHING_BLANKS = re.compile(r"\s ")
PIECE_END = re.compile(r"(?<=\S)(?= )")


def byte_level_alphabet() -> dict[str, int]:
    """The characters that stand for bytes in a byte-level vocabulary: printable Latin-1 for
    itself, other bytes by characters from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Tokenizers:
    """A byte-level tokenizer (JSON file) and a sentence-piece model, with the bytes of each id."""

    def __init__(self, byte_level: bytes, pieces: bytes):
        self.a = Tokenizer.from_buffer(byte_level)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        letters = byte_level_alphabet()
        self.bytes_a = [bytes(letters.get(c, 0) for c in self.a.id_to_token(i) or "")
                        for i in range(self.a.get_vocab_size())]
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i)
                        else p.replace("▁", " ").encode()
                        for i, p in enumerate(map(self.b.id_to_piece, range(len(self.b))))]
        self.blank = self.b.piece_to_id("▁")
        same = {text: i for i, text in enumerate(self.bytes_b)}
        #: For each id of the first vocabulary the id with the same bytes in the second, or -1.
        self.identity = np.array([same.get(text, -1) for text in self.bytes_a], np.int64)

    def encode(self, pieces: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids of blank-led pieces, given without that blank; none where the bytes differ."""
        first = [e.ids for e in self.a.encode_batch_fast([" " + p for p in pieces],
                                                         add_special_tokens=False)]
        second = [ids if piece else [self.blank]
                  for piece, ids in zip(pieces, self.b.encode(pieces, num_threads=1))]
        spell = lambda of, ids: b"".join([of[i] for i in ids])
        whole = (" " + " ".join(pieces)).encode()
        if not (spell(self.bytes_a, chain.from_iterable(first)) == whole
                == spell(self.bytes_b, chain.from_iterable(second))):
            for i, piece in enumerate(pieces):
                if not (spell(self.bytes_a, first[i]) == b" " + piece.encode()
                        == spell(self.bytes_b, second[i])):
                    first[i] = second[i] = []
        return first, second


def cut_into_pieces(text: str) -> list[str]:
    """Pieces that both tokenizers encode on their own, each without the blank that leads it."""
    if TOUCHING_BLANKS.search(" " + text[:1]) or TOUCHING_BLANKS.search(text):
        return [p[1:] for p in PIECE_END.split(" " + text)]
    return text.split(" ")


class Alignments(dict):
    """Numbers pieces as they come and keeps how the two tokenizers cut each."""

    def __init__(self, tokenizers: Tokenizers):
        self.tokenizers = tokenizers
        self.new: list[str] = []
        #: Groups of each piece as text, "a1,a2|b1;a3|b2"; empty if the tokenizers' bytes differ.
        self.groups: list[str] = []
        self.sizes = np.zeros((0, 4), np.int64)  # tokens of both, groups and links of each piece
        self.links = np.zeros(0, np.int64)  # pairs of ids as one number, piece by piece
        self.lengths = [np.array([len(b) for b in of])
                        for of in (tokenizers.bytes_a, tokenizers.bytes_b)]
        self.names = [[f"{i}{end}" for i in range(len(of)) for end in ",;"]
                      for of in self.lengths]

    def __missing__(self, piece: str) -> int:
        self.new.append(piece)
        self[piece] = n = len(self)
        return n

    def learn(self) -> None:
        """Aligns the pieces met since the last call, some at a time to save memory."""
        for at in range(0, len(self.new), 10_000):
            self._align(self.tokenizers.encode(self.new[at:at + 10_000]))
        self.new = []

    def _align(self, encoded: tuple[list[list[int]], list[list[int]]]) -> None:
        edges = [np.append(0, np.cumsum([len(ids) for ids in of])) for of in encoded]
        ids = [np.fromiter(chain.from_iterable(of), np.int64) for of in encoded]
        end = [np.cumsum(length[of]) for length, of in zip(self.lengths, ids)]
        start = [e - length[of] for e, length, of in zip(end, self.lengths, ids)]
        low = np.searchsorted(end[1], start[0], "right")
        meets = np.searchsorted(start[1], end[0], "left") - low
        links = np.repeat(ids[0], meets) * len(self.lengths[1]) + ids[1][_ranges(low, meets)]
        closes = [np.isin(end[0], end[1]), np.isin(end[1], end[0])]
        per_piece = lambda x: np.diff(np.append(0, np.cumsum(x))[edges[0]])
        sizes = np.stack([*map(np.diff, edges), per_piece(closes[0]), per_piece(meets)], 1)
        self.sizes = np.concatenate([self.sizes, sizes])
        self.links = np.concatenate([self.links, links])
        named = ["".join([names[i] for i in (2 * of + close).tolist()]).split(";")
                 for names, of, close in zip(self.names, ids, closes)]
        groups = [f"{a}|{b}" for a, b in zip(*named)]
        edge = np.append(0, np.cumsum(sizes[:, 2])).tolist()
        self.groups += [";".join(groups[i:j]) for i, j in zip(edge, edge[1:])]


def _ranges(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of each range, one after another."""
    return np.arange(count.sum()) - np.repeat(np.cumsum(count) - count - start, count)


#: A chunk of documents as one row. pairs and times hold, document after document, its distinct
#: pairs of ids and how often each is linked; n_pairs tells how many a document has.
CHUNK = """doc_id array<string>, n_a array<bigint>, n_b array<bigint>, n_groups array<bigint>,
    n_links array<bigint>, groups_sha256 array<string>, n_pairs array<bigint>, pairs binary,
    times binary"""


def _align(files, chunk_size: int, remembered: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizers = Tokenizers(*files.value)
        known = Alignments(tokenizers)
        for frame in frames:
            size = frame["text"].str.len().fillna(0).cumsum() // chunk_size
            for _, some in frame.groupby(size, sort=False):
                texts = [t if isinstance(t, str) else "" for t in some["text"]]
                pieces = [[known[p] for p in cut_into_pieces(t)] if t else [] for t in texts]
                known.learn()
                yield _chunk(some["doc_id"], pieces, known)
                if len(known) > remembered:  # pieces are only remembered for speed
                    known = Alignments(tokenizers)
    return run


def _chunk(doc_ids: pd.Series, pieces: list[list[int]], known: Alignments) -> pd.DataFrame:
    usable = known.sizes[:, 0] > 0
    piece = np.fromiter(chain.from_iterable(pieces), np.int64)
    doc = np.repeat(np.arange(len(pieces)), [len(p) for p in pieces])
    broken = np.bincount(doc, ~usable[piece], len(pieces)) > 0
    piece, doc = piece[~broken[doc]], doc[~broken[doc]]
    sizes = [np.bincount(doc, known.sizes[piece, k], len(pieces)).astype(np.int64)
             for k in range(4)]
    digests = [hashlib.sha256(";".join([known.groups[i] for i in p]).encode()).hexdigest()
               if p and not b else "" for p, b in zip(pieces, broken)]
    count = known.sizes[piece, 3]
    first = np.append(0, np.cumsum(known.sizes[:, 3]))[piece]
    link, doc = known.links[_ranges(first, count)], np.repeat(doc, count)
    pairs = len(known.lengths[0]) * len(known.lengths[1])
    held, times = np.unique(doc * pairs + link, return_counts=True)
    doc, link = np.divmod(held, pairs)
    return pd.DataFrame({
        "doc_id": [doc_ids.tolist()], **{n: [x] for n, x in zip(
            ("n_a", "n_b", "n_groups", "n_links"), sizes)}, "groups_sha256": [digests],
        "n_pairs": [np.bincount(doc, minlength=len(pieces))],
        "pairs": link.tobytes(), "times": times.tobytes()})


def _count_pairs(identity, width: int):
    """Documents of each pair: of pairs with the same bytes for the whole task (chunk null), of
    others for each chunk."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        same = np.zeros(len(identity.value), np.int64)
        for frame in frames:
            for chunk, pairs in zip(frame["chunk"], frame["pairs"]):
                pair = np.frombuffer(pairs, np.int64)
                alike = identity.value[pair // width] == pair % width
                same += np.bincount(pair[alike] // width, minlength=len(same))
                pair, n = np.unique(pair[~alike], return_counts=True)
                yield pd.DataFrame({"chunk": chunk, "pair": pair, "n": n}, dtype="Int64")
        a = np.flatnonzero(same)
        yield pd.DataFrame({"chunk": None, "pair": a * width + identity.value[a], "n": same[a]},
                           dtype="Int64")
    return run


def _rate(identity, same, best, width: int):
    """Adds up, for each document, the counts of its links and the links that are the best."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.to_dict("records"):
                pair = np.frombuffer(row["pairs"], np.int64)
                times = np.frombuffer(row["times"], np.int64)
                a = pair // width
                n = np.where(identity.value[a] == pair % width, same.value[a], 0)
                if row["met"] is not None:
                    order = np.argsort(row["met"])
                    met, counts = row["met"][order], row["met_in"][order]
                    at = np.minimum(np.searchsorted(met, pair), len(met) - 1)
                    n = np.where(met[at] == pair, counts[at], n)
                doc = np.repeat(np.arange(len(row["n_pairs"])), row["n_pairs"])
                add = lambda x: np.add.reduceat(np.append(x, 0), np.append(0, np.cumsum(
                    row["n_pairs"]))[:-1]) * (row["n_pairs"] > 0)
                out = {k: row[k] for k in ("doc_id", "n_a", "n_b", "n_groups", "n_links")}
                yield pd.DataFrame(out | {"n_best": add(times * (n == best.value[a])),
                                          "count_sum": add(times * n),
                                          "groups_sha256": row["groups_sha256"]})
    return run


def align_tokens(documents: DataFrame, byte_level_file: str, piece_file: str,
                 chunk_size: int = 2_000_000, remembered: int = 250_000) -> DataFrame:
    """How the tokens of a byte-level tokenizer (a) and a sentence-piece model (b) meet.

    Per document (doc_id, text): n_a and n_b tokens, n_groups, n_links, n_best (links whose pair
    is in as many documents as any pair of its first id), count_sum (documents of each link's pair,
    added up) and groups_sha256, a digest of the groups as "a1,a2|b1;a3|b2,b3". Both see the text
    with a blank before it. A null or empty text, and one that a tokenizer doesn't give back byte
    by byte, has no tokens: zeros and an empty digest. Rows that repeat a doc_id, or have none,
    count as documents of their own. Other columns are not read. chunk_size (characters) and
    remembered (pieces that a task keeps) set what a task holds at once, not the result.
    """
    spark = documents.sparkSession
    files = []
    for name in (byte_level_file, piece_file):
        with open(name, "rb") as f:
            files.append(f.read())
    tokenizers, share = Tokenizers(*files), spark.sparkContext.broadcast
    width, size = len(tokenizers.bytes_b), len(tokenizers.bytes_a)
    identity = share(tokenizers.identity)
    aligned = documents.select(F.col("doc_id").cast("string"), F.col("text").cast("string"))
    held = cut(aligned.mapInPandas(_align(share(files), chunk_size, remembered), CHUNK)
               .withColumn("chunk", F.monotonically_increasing_id()))
    met = cut(held.select("chunk", "pairs").mapInPandas(
        _count_pairs(identity, width), "chunk bigint, pair bigint, n bigint"))
    totals = cut(met.where("chunk is not null").groupBy("pair").agg(F.sum("n").alias("total")))

    def vector(counts: DataFrame) -> np.ndarray:
        """Counts by first id: as many numbers as the vocabulary has ids."""
        out = np.zeros(size, np.int64)
        for a, n in counts.collect():
            out[a] = n
        return out

    first = F.expr(f"pair div {width}").alias("a")
    same = vector(met.where("chunk is null").groupBy(first).agg(F.sum("n")))
    best = np.maximum(same, vector(totals.groupBy(first).agg(F.max("total"))))
    counts = (met.where("chunk is not null").join(totals, "pair").groupBy("chunk")
              .agg(F.collect_list(F.struct("pair", "total")).alias("met"))
              .select("chunk", F.col("met.pair").alias("met"), F.col("met.total").alias("met_in")))
    return held.join(counts, "chunk", "left").mapInPandas(
        _rate(identity, share(same), share(best), width),
        """doc_id string, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint,
        count_sum bigint, groups_sha256 string""").withColumn(
        "doc_id", F.col("doc_id").cast(documents.schema["doc_id"].dataType))


def document_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's alignment; the tokenizers are read from the folder TOKENIZER_DIR."""
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name)
             for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    return align_tokens(spark.read.parquet(f"{folder}/documents.parquet"), *files)
