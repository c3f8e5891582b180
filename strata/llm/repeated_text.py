"""Removes passages that an earlier document already has, however long the corpus repeats itself.

Texts are cut into phrases by a rolling hash: every string of `length` bytes has a trigger, the
least of the hashes of its short substrings, and strings in a row with the same trigger form a
phrase. Equal strings have equal triggers wherever they stand, so repeated text is cut alike.
The distinct phrases make a dictionary, ordered by trigger and content, in which every phrase
knows the first document that has it:

* a phrase whose content an earlier document has is a repeat as a whole;
* where phrases differ but share a trigger, they may have some strings in common, and only there
  single strings are put in order and looked up;
* all other phrases are new.

So long repeats cost a few bytes for each phrase, and no string of the corpus is compared one by
one unless its trigger is met with different text around it. Documents with the same texts are
handled like any others; copies met within one task are settled there, before any exchange.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.hashing import chunks, mix, pack, spans, sums, unpack
from strata.session import cut

#: Bytes of a trigger.
TRIGGER = 20
#: Low bits of a packed hash that hold a position; a text may be a quarter of a gigabyte long.
PLACE = np.uint64((1 << 28) - 1)
FOUND = {"doc": "i8", "start": "i4", "more": "u1"}


def phrases(texts: list[bytes], length: int) -> dict[str, np.ndarray]:
    """The phrases of texts: trigger (key), content (tag), text, start, and `more` strings after
    the one at start."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    edge = np.append(0, np.cumsum([len(t) for t in texts]))
    n = len(data) - length + 1
    if n <= 0:
        return {k: np.zeros(0, np.uint64) for k in ("key", "tag", "text", "start", "more")}
    running = sums(data)
    at = np.arange(len(data) - TRIGGER + 1)
    hashes = spans(running, at, at + TRIGGER)
    least = (hashes & ~PLACE) | at.astype(np.uint64)
    width, reach = length - TRIGGER + 1, 1
    while 2 * reach <= width:
        least, reach = np.minimum(least[:-reach], least[reach:]), 2 * reach
    if width > reach:
        least = np.minimum(least[:reach - width], least[width - reach:])
    trigger = (least & PLACE).astype(np.int64)
    new = np.diff(trigger, prepend=-1) != 0
    new[edge[edge < n]] = True
    start = np.flatnonzero(new)
    text = np.searchsorted(edge, start, side="right") - 1
    ends = edge[text + 1] - length  # strings beyond it would cross into the next text
    last = np.minimum(np.append(start[1:], n) - 1, ends)
    start, last, text = (x[start <= ends] for x in (start, last, text))
    tag = mix(spans(running, start, last + length) + (trigger[start] - start).astype(np.uint64))
    return {"key": hashes[trigger[start]], "tag": tag, "text": text,
            "start": start - edge[text], "more": last - start}


def strings(texts: list[bytes], text: np.ndarray, start: np.ndarray, more: np.ndarray,
            length: int) -> dict[str, np.ndarray]:
    """Hashes of the single strings of some phrases."""
    edge = np.append(0, np.cumsum([len(t) for t in texts]))
    count = more.astype(np.int64) + 1
    nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    start, text = np.repeat(start.astype(np.int64), count) + nth, np.repeat(text, count)
    at = edge[text] + start
    running = sums(np.frombuffer(b"".join(texts), np.uint8))
    return {"key": spans(running, at, at + length), "text": text, "start": start}


def _first_only(found: dict[str, np.ndarray], names: tuple[str, ...]) -> np.ndarray:
    """Whether an entry is from the smallest document among those equal in `names`."""
    order = np.lexsort((found["doc"], *(found[n] for n in names)))
    new = np.zeros(len(order), bool)
    new[:1] = True
    for n in names:
        new[1:] |= np.diff(found[n][order]) != 0
    least = found["doc"][order][np.flatnonzero(new)][np.cumsum(new) - 1]
    out = np.zeros(len(order), bool)
    out[order] = found["doc"][order] == least
    return out


def _reply(found: dict[str, np.ndarray], parts: int, open_: bool):
    """Entries as rows for the parts of their documents."""
    if len(found["doc"]):
        columns = {k: found[k].astype(t) for k, t in FOUND.items()}
        part = np.mod(columns["doc"], parts).astype(np.uint64)
        for row in pack(part, parts, **columns):
            yield {"part": row["bucket"], "open": open_} | {k: row[k] for k in FOUND}


def _entries(found: dict[str, np.ndarray], buckets: int):
    """Entries as rows for the buckets of their keys."""
    upper = found | {"key": found["key"] >> np.uint64(32)}
    return pack(found["key"], buckets, **{k: upper[k].astype(t) for k, t in ENTRY.items()})


REPLY = "part int, open boolean, doc binary, start binary, more binary"
#: What is exchanged of a phrase or string. The key holds the upper half of a hash; the tag alone
#: tells contents apart, as a common passage has as many phrases with one key as it has neighbours.
ENTRY = {"key": "u4", "tag": "u8", **FOUND}


def _offer(length: int, buckets: int, parts: int):
    """Phrases by bucket of their trigger; repeats within a chunk are answered at once."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for ids, texts in chunks(frame["doc_id"], frame["text"]):
                found = phrases(texts, length)
                found["doc"] = np.array(ids, np.int64)[found.pop("text").astype(np.int64)]
                first = _first_only(found, ("tag", "key"))
                rows = [r | {"bucket": r["part"] % buckets} for r in _reply(
                    {k: v[~first] for k, v in found.items()}, parts, False)]
                rows += _entries({k: v[first] for k, v in found.items()}, buckets)
                if rows:
                    yield pd.DataFrame(rows, columns=["bucket", *ENTRY, "part"])
    return run


def _look_up(parts: int):
    """The dictionary of a bucket: answers repeats, and phrases that need a closer look (open).

    Rows that carry a part are answers already and pass.
    """
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        asked = []
        for frame in frames:
            asked.append(frame[frame["part"].isna()])
            answers = frame[frame["part"].notna()]
            if len(answers):
                yield answers.assign(open=False)[["part", "open", *FOUND]].astype({"part": int})
        found = unpack(asked, **ENTRY)
        order = np.argsort(found["key"])
        same = np.diff(found["key"][order]) == 0
        shared = order[np.append(same, False) | np.append(False, same)]
        found = {k: v[shared] for k, v in found.items()}
        first = _first_only(found, ("tag", "key"))
        rows = list(_reply({k: v[~first] for k, v in found.items()}, parts, False))
        found = {k: v[first] for k, v in found.items()}
        if len(found["key"]):
            _, at = np.unique(found["key"], return_inverse=True)
            high = np.zeros(at.max() + 1, np.uint64)
            low = ~high
            np.minimum.at(low, at, found["tag"])
            np.maximum.at(high, at, found["tag"])
            differ = (low < high)[at]
            rows += _reply({k: v[differ] for k, v in found.items()}, parts, True)
        if rows:
            yield pd.DataFrame(rows, columns=["part", "open", *FOUND])
    return run


def _read(f: pd.DataFrame) -> dict[str, np.ndarray]:
    return unpack([f], **FOUND)


def _texts(f: pd.DataFrame) -> tuple[np.ndarray, list[bytes]]:
    """Documents of a part in order of doc_id."""
    f = f.sort_values("doc_id", kind="stable")
    return f["doc_id"].to_numpy(np.int64), [t.encode("utf-8", "surrogatepass")
                                            if isinstance(t, str) else b"" for t in f["text"]]


def _single_strings(length: int, buckets: int):
    def run(documents: pd.DataFrame, replies: pd.DataFrame) -> pd.DataFrame:
        rows, asked = [], _read(replies)
        if len(documents) and len(asked["doc"]):
            ids, texts = _texts(documents)
            text = np.searchsorted(ids, asked["doc"])
            found = strings(texts, text, asked["start"], asked["more"], length)
            found |= {"doc": ids[found.pop("text")], "more": np.zeros(len(found["key"])),
                      "tag": found["key"]}
            rows = list(_entries(found, buckets))
        return pd.DataFrame(rows, columns=["bucket", *ENTRY, "part"])
    return run


def _remove(length: int):
    def run(documents: pd.DataFrame, replies: pd.DataFrame) -> pd.DataFrame:
        found, out = _read(replies), []
        order = np.argsort(found["doc"], kind="stable")
        found = {k: v[order].astype(np.int64) for k, v in found.items()}
        ids, texts = _texts(documents)
        low, high = (np.searchsorted(found["doc"], ids, side) for side in ("left", "right"))
        for i, data, a, b in zip(ids, texts, low, high):
            change = np.zeros(len(data) + 1, np.int64)
            np.add.at(change, found["start"][a:b], 1)
            np.add.at(change, found["start"][a:b] + found["more"][a:b] + length, -1)
            gone = np.cumsum(change[:-1]) > 0
            kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
            out.append((i, len(data), int(gone.sum()),
                        int(np.sum(np.diff(gone, prepend=False) & gone)), kept))
        return pd.DataFrame(out, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])
    return run


def remove_repeats(documents: DataFrame, length: int = 50, part_bytes: int = 4_000_000,
                   bucket_bytes: int = 60_000_000) -> DataFrame:
    """Per document (doc_id, text): n_bytes, n_removed, n_spans and kept, the remaining bytes.

    A byte goes if a string of `length` bytes that covers it also starts in a document with a
    smaller doc_id; strings are judged on the texts as given. Null texts are empty. Rows with a
    null doc_id are left out, as they have no place in the order; rows that repeat a doc_id are
    searched as one document but each is returned. Other columns are not read.
    """
    spark = documents.sparkSession
    documents = documents.where("doc_id is not null").select(F.col("doc_id").cast("bigint"), "text")
    total = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parts = max(tasks, total // part_bytes + 1)
    buckets = max(tasks, total // bucket_bytes + 1)
    entry = ", ".join(["bucket int", *(f"{k} binary" for k in ENTRY), "part int"])

    def looked_up(entries: DataFrame) -> DataFrame:
        return cut(entries.repartitionById(buckets, F.col("bucket")).select(*ENTRY, "part")
                   .mapInPandas(_look_up(parts), REPLY))

    answered = looked_up(documents.mapInPandas(_offer(length, buckets, parts), entry))
    by_part = documents.withColumn("part", F.pmod("doc_id", F.lit(parts)).cast("int"))
    open_ = by_part.groupBy("part").cogroup(answered.where("open").groupBy("part"))
    closer = looked_up(open_.applyInPandas(_single_strings(length, buckets), entry))
    gone = answered.unionByName(closer).where("not open")
    return by_part.groupBy("part").cogroup(gone.groupBy("part")).applyInPandas(
        _remove(length),
        "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def without_repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how much of it earlier documents have, and a digest of the rest."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    return remove_repeats(documents).select("doc_id", "n_bytes", "n_removed", "n_spans",
                                            F.sha2("kept", 256).alias("kept_sha256"))
