"""Finds benchmark items in documents, also with other numbers, names and units put in.

Texts become templates: a number, a name (a capital inside a sentence) or a unit after a number is
replaced by a placeholder of its type, every other word by itself in lower case. Names in a row are
one name, told by its last word, and so are numbers; number words are numbers, and a unit written to
its number stands alone ("New York", "seven" and "7km" read as "Paris", "7" and "7 km" do). Windows of
template words are joined by hash. Along one alignment of an item, each of its values may stay or
turn into one other value (a question with every 5 turned into 7 is consistent), the one met most
often; windows with any other value don't count. The item's share of windows found decides.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.hashing import BASE, mix, powers
from strata.session import cut

WORD, NUMBER, NAME, UNIT = range(4)
NUMERIC = re.compile(r"[-+$€£#]*\d[\d.,:/]*(%|[a-zA-Z]{0,3})$")
#: Words that are units when a number stands before them.
UNITS = frozenset("""% percent mm cm m km inch inches foot feet yard yards mile miles mg g kg gram
grams ounce ounces pound pounds ton tons ml l litre litres liter liters gallon gallons s sec second
seconds min minute minutes h hour hours day days week weeks month months year years cent cents
dollar dollars euro euros degree degrees km/h mph""".split())
GLUED = re.compile(r"([-+$€£#]*\d[\d.,:/]*)(\D+)$")
SMALL_NUMBERS = """zero one two three four five six seven eight nine ten eleven twelve thirteen
fourteen fifteen sixteen seventeen eighteen nineteen""".split()
TENS = "twenty thirty forty fifty sixty seventy eighty ninety".split()
NUMBER_WORDS = (
    {word: str(n) for n, word in enumerate(SMALL_NUMBERS)}
    | {word: str(10 * n) for n, word in enumerate(TENS, 2)}
    | {f"{ten}-{word}": str(10 * n + k) for n, ten in enumerate(TENS, 2)
       for k, word in enumerate(SMALL_NUMBERS[1:10], 1)}
    | {"hundred": "100", "thousand": "1000", "million": "1000000"})
PUNCTUATION = "\x00.,;:!?\"'()[]{}<>«»“”‘’…-–—*"
#: Bits of the filter that tells which windows can be an item's; its size never depends on data.
FILTER_BITS = 1 << 26


def _value(word: str) -> int:
    return int.from_bytes(
        hashlib.blake2b(word.encode("utf-8", "surrogatepass"), digest_size=8).digest())


class Vocabulary(dict):
    """Numbers words as they come, and keeps what matters of each."""

    FACTS = np.dtype([("value", "u8"), ("unit", "u8"), ("kind", "i1"), ("ends", "?"),
                      ("pauses", "?"), ("empty", "?")])

    def __init__(self):
        self.new: list[tuple[int, int, int, bool, bool, bool]] = []
        self.known = np.zeros(0, self.FACTS)

    def __missing__(self, word: str) -> int:
        bare = word.strip(PUNCTUATION) or word.strip("\x00")
        lowered = bare.lower()
        lowered, unit = NUMBER_WORDS.get(lowered, lowered), 0
        if (glued := GLUED.match(lowered)) and glued[2] in UNITS:
            lowered, unit = glued[1], _value(glued[2])
        kind = (NUMBER if NUMERIC.match(lowered) else NAME if bare[:1].isupper()
                else UNIT if lowered in UNITS else WORD)
        self.new.append((_value(lowered), unit, kind, word[-1] in "\x00.!?:",
                         word[-1] in PUNCTUATION, not bare))
        self[word] = n = len(self)
        return n

    def read(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Template words of all texts (kind above WORD: a placeholder), and where each text begins.

        The last word of a line ends a sentence.
        """
        words = [[self[w] for w in t.replace("\n", "\x00 ").split()] for t in texts]
        self.known = np.append(self.known, np.array(self.new, self.FACTS))
        self.new = []
        ids = np.fromiter(chain.from_iterable(words), np.int64)
        edge = np.append(0, np.cumsum([len(w) for w in words]))
        return _templates(*_split_units(self.known[ids], edge))


def _split_units(facts: np.ndarray, edge: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words with each unit written to its number as a word of its own."""
    times = 1 + (facts["unit"] != 0)
    word = np.repeat(np.arange(len(facts)), times)
    unit = np.diff(word, prepend=-1) == 0
    out = facts[word]
    out["value"][unit], out["kind"][unit] = out["unit"][unit], UNIT
    return out, np.append(0, np.cumsum(times))[edge]


def _begins(count: int, edge: np.ndarray) -> np.ndarray:
    """Which of the words are the first of a text."""
    begins = np.zeros(count, bool)
    begins[edge[:-1][np.diff(edge) > 0]] = True
    return begins


def _templates(facts: np.ndarray, edge: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tells placeholders from plain words, and makes names or numbers in a row one."""
    begins, before, kind = _begins(len(facts), edge), np.roll(facts, 1), facts["kind"]
    slot = ((kind == NUMBER) | (kind == NAME) & ~begins & ~before["ends"]
            | (kind == UNIT) & ~begins & (before["kind"] == NUMBER))
    kind = np.where(slot, kind, WORD)
    goes_on = (~begins & ~before["pauses"] & (kind == np.roll(kind, 1))
               & ((kind == NAME) | (kind == NUMBER)))
    first, last = np.flatnonzero(~goes_on), np.flatnonzero(np.append(~goes_on, True)[1:])
    out = facts[last]
    out["kind"] = kind[first]
    number = out["kind"] == NUMBER
    total = np.append(np.uint64(0), np.cumsum(facts["value"]))
    out["value"][number] = (total[last + 1] - total[first])[number]
    return out, np.searchsorted(first, edge)


def _windows(facts: np.ndarray, edge: np.ndarray, words: int) -> tuple[np.ndarray, ...]:
    """Hashes of all windows of template words, each word's slot value (0: none), and which
    windows lie in one text and have at least two plain words."""
    begins, slot = _begins(len(facts), edge), facts["kind"] != WORD
    code = mix(np.where(slot, facts["kind"].astype(np.uint64), facts["value"]))
    plain = (~slot & ~facts["empty"]).astype(np.int8)
    n = max(0, len(facts) - words + 1)
    hashes, literal, crossing = np.zeros(n, np.uint64), np.zeros(n, np.int8), np.zeros(n, bool)
    for k, weight in enumerate(powers(BASE, words)):
        hashes += code[k:k + n] * weight
        literal += plain[k:k + n]
        if k:
            crossing |= begins[k:k + n]
    return mix(hashes), np.where(slot, facts["value"], np.uint64(0)), (literal >= 2) & ~crossing


def _groups(frame: pd.DataFrame, size: int = 1_000_000) -> Iterator[tuple[np.ndarray, list[str]]]:
    """Ids and texts of a frame in groups of about `size` characters, without null texts."""
    frame = frame[frame["text"].notna()]
    group = frame["text"].str.len().cumsum() // size
    for _, some in frame.groupby(group, sort=False):
        yield some["id"].to_numpy(), some["text"].tolist()


def _read(id_name: str, sizes: list[int], bits=None):
    """Rows of windows: id, position, hash and slot values.

    With bits, all windows of the given sizes that are in them. Without, those that stand for an
    item: of the largest size after the first word, or the whole of an item that is no longer.
    """
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabulary = Vocabulary()
        for frame in frames:
            for ids, texts in _groups(frame):
                facts, edge = vocabulary.read(texts)
                for size in sizes:
                    hashes, slots, told = _windows(facts, edge, size)
                    if bits is not None:
                        bit = hashes % np.uint64(FILTER_BITS)
                        held = bits.value[(bit >> np.uint64(3)).astype(np.int64)]
                        told &= (held >> (bit & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
                    at = np.flatnonzero(told)
                    text = np.searchsorted(edge, at, side="right") - 1
                    if bits is None:
                        length = np.diff(edge)[text]
                        keep = (length == size) | (
                            (length > size) & (size == max(sizes)) & (at > edge[text]))
                        at, text = at[keep], text[keep]
                    if len(at):
                        yield pd.DataFrame({
                            id_name: ids[text], "position": at - edge[text],
                            "window": hashes[at].view(np.int64),
                            "slots": [slots[i:i + size].view(np.int64) for i in at]})
                if len(vocabulary) > 1_000_000:  # words are only remembered for speed
                    vocabulary = Vocabulary()
    return run


def _filter(items: DataFrame) -> np.ndarray:
    """A bit for each window of the items, as bytes; built by Spark, of fixed size."""
    held = items.select(F.pmod("window", F.lit(FILTER_BITS)).alias("bit")).groupBy(
        F.expr("bit div 8").alias("byte")).agg(
        F.expr("bit_or(shiftleft(1, cast(bit % 8 as int)))").alias("bits"))
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    rows = held.toPandas()
    bits[rows["byte"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.uint8)
    return bits


def _consistent(windows: Column) -> Column:
    """Positions of an alignment's windows whose values all stay or turn as they usually do."""
    changes = F.filter(F.flatten(windows["values"]), lambda x: x["item"] != x["doc"])
    counted = F.transform(F.array(changes), lambda every: F.transform(
        F.array_distinct(every), lambda x: F.struct(
            x["item"].alias("item"), F.size(F.filter(every, lambda y: y == x)).alias("n"),
            x["doc"].alias("doc"))))
    usual = F.transform(counted, lambda every: F.filter(every, lambda x: ~F.exists(
        every, lambda y: (y["item"] == x["item"]) & (y > x))))
    # Arrays of one element, so that each step is computed once and not for every window.
    return F.flatten(F.transform(usual, lambda known: F.transform(
        F.filter(windows, lambda w: F.forall(
            w["values"], lambda v: (v["item"] == v["doc"]) | F.exists(
                known, lambda x: (x["item"] == v["item"]) & (x["doc"] == v["doc"])))),
        lambda w: w["position"])))


def find_items(documents: DataFrame, benchmark: DataFrame, words: int = 5,
               min_share: float = 0.8) -> DataFrame:
    """Pairs (doc_id, item_id) of documents (doc_id, text) that hold a benchmark item.

    Also returns share (of the item's windows found, at least min_share) and changed (whether
    numbers, names or units differ). An item's first word is left out: its capital tells nothing.
    Items of at most `words` words are looked up as a whole, with the first. Windows with fewer than
    two plain words are left out, so items of placeholders only are never found; nor are items of
    one or two words, which any text may have. Null and empty texts hold nothing. Equal
    doc_ids count as one document, equal item_ids as one item. Other columns are not read.
    """
    spark = documents.sparkSession
    schema = "position int, window bigint, slots array<bigint>"
    items = cut(benchmark.where("item_id is not null").select(F.col("item_id").alias("id"), "text")
                .mapInPandas(_read("item_id", [*range(3, words), words]),
                             "item_id bigint, " + schema))
    sizes = [r[0] for r in items.select(F.size("slots")).distinct().collect()]
    bits = spark.sparkContext.broadcast(_filter(items))
    held = documents.select(F.col("doc_id").cast("bigint").alias("id"), "text").mapInPandas(
        _read("doc_id", sizes, bits), "doc_id bigint, " + schema)
    totals = items.groupBy("item_id").agg(F.count_distinct("position").alias("windows"))
    met = held.select("doc_id", "window", F.col("position").alias("_at"),
                      F.col("slots").alias("_theirs")).join(items, "window")
    values = F.filter(F.arrays_zip(F.col("slots").alias("item"), F.col("_theirs").alias("doc")),
                      lambda x: x["item"] != 0)
    offset = (F.col("_at") - F.col("position")).alias("_offset")
    lined_up = (met.groupBy("doc_id", "item_id", offset)
                .agg(F.collect_set(F.struct("position", values.alias("values"))).alias("_windows")))
    changed = F.exists(F.flatten("_windows.values"), lambda x: x["item"] != x["doc"])
    return (lined_up.select("doc_id", "item_id", changed.alias("changed"),
                            _consistent(F.col("_windows")).alias("_found"))
            .groupBy("doc_id", "item_id")
            .agg(F.size(F.array_distinct(F.flatten(F.collect_set("_found")))).alias("_found"),
                 F.bool_and("changed").alias("changed"))
            .join(totals, "item_id").withColumn("share", F.col("_found") / F.col("windows"))
            .where(F.col("share") >= min_share).select("doc_id", "item_id", "share", "changed"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item."""
    return find_items(spark.read.parquet(f"{folder}/documents.parquet"),
                      spark.read.parquet(f"{folder}/benchmark.parquet"))
