"""Finds license notices in documents and says where they stand and how much of them.

Templates of notices are cut into runs of three words; the smallest hash of every two runs in a row
(winnowing) is a fingerprint and leads, through an inverted index, to the templates and places that
hold it. Where a document's fingerprint meets one, the template is aligned with the text around it,
within a band around the matching diagonal, so missing, added and changed words cost little.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from strata.llm.hashing import BASE, chunks, mix, powers, spans, sums

#: Notices as their licenses word them, without names and years.
TEMPLATES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        "you may not use this file except in compliance with the License. You may obtain a copy of"
        " the License at http://www.apache.org/licenses/LICENSE-2.0"],
    "MIT": [
        "Released under the MIT License", "Licensed under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        " software and associated documentation files (the \"Software\"), to deal in the Software"
        " without restriction, including without limitation the rights to use, copy, modify,"
        " merge, publish, distribute, sublicense, and/or sell copies of the Software"],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3",
        "under the terms of the GNU General Public License as published by the Free Software"
        " Foundation, either version 3 of the License, or (at your option) any later version"],
    "GPL-2.0": [
        "This work is licensed under the GNU General Public License, version 2",
        "under the terms of the GNU General Public License as published by the Free Software"
        " Foundation; either version 2 of the License, or (at your option) any later version"],
    "LGPL": ["under the terms of the GNU Lesser General Public License as published by the Free"
             " Software Foundation"],
    "AGPL-3.0": ["under the terms of the GNU Affero General Public License as published by the"
                 " Free Software Foundation"],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are"
            " permitted provided that the following conditions are met"],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with"
            " or without fee is hereby granted"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v."
                " 2.0"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0", "This work is licensed under a Creative Commons"
                  " Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0", "This work is licensed under a Creative Commons"
                     " Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0", "This work is licensed under a Creative Commons"
                     " Attribution-NonCommercial 4.0 International License"],
    "Unlicense": ["This is free and unencumbered software released into the public domain"],
}
RUN, WINDOW = 3, 2
IN_WORD = np.array([chr(b).isalnum() and b < 128 or b >= 128 for b in range(256)])


def words(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the words (letters and digits, A-Z lower-cased) with their first and last byte."""
    symbols = np.frombuffer(data.lower(), np.uint8)
    change = np.flatnonzero(np.diff(IN_WORD[symbols], prepend=False, append=False))
    start, end = change[::2], change[1::2]
    return spans(sums(symbols), start, end), start, end


def fingerprints(word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Winnowed hashes of runs of words and the word at which each begins."""
    n = len(word) - RUN + 1
    if n <= 0:
        return word[:0], np.zeros(0, np.int64)
    weights = powers(BASE, RUN)
    runs = mix(sum(word[k:k + n] * weights[k] for k in range(RUN)))
    if n < WINDOW:
        return runs, np.arange(n)
    at = np.unique(np.arange(n - 1) + (runs[1:] < runs[:-1]))
    return runs[at], at


class Index:
    """Inverted index from fingerprints to (template, word)."""

    def __init__(self, templates: dict[str, list[str]]):
        self.names, self.texts = [], []
        self.places: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for name, notices in templates.items():
            for notice in notices:
                word = words(notice.encode())[0]
                for h, at in zip(*fingerprints(word)):
                    self.places[int(h)].append((len(self.names), int(at)))
                self.names.append(name)
                self.texts.append(word)
        self.known = np.array(sorted(self.places), np.uint64)


def align(template: np.ndarray, text: np.ndarray, shift: int, band: int) -> tuple[int, int, int]:
    """Longest common run of words in order within a band: matched words, first, last + 1.

    Template word i may match text words i + shift - band to i + shift + band. Of equal matches the
    shortest span is taken.
    """
    best: dict[int, tuple[int, int, int]] = {}
    for i, w in enumerate(template):
        low = max(0, i + shift - band)
        high = min(len(text), i + shift + band + 1)
        for j in low + np.flatnonzero(text[low:high] == w)[::-1]:
            before = max((v for k, v in best.items() if k < j), key=lambda v: (v[0], v[1]),
                         default=(0, int(j), 0))
            new = (before[0] + 1, before[1], int(j) + 1)
            if new[0] > best.get(int(j), (0,))[0]:
                best[int(j)] = new
    return max(best.values(), key=lambda v: (v[0], v[1] - v[2]), default=(0, 0, 0))


def notices(data: bytes, word: np.ndarray, start: np.ndarray, end: np.ndarray, index: Index,
            min_share: float, band: int) -> list[tuple]:
    """Notices in one text: license, share, first and last + 1 character; none overlap."""
    hashes, at = fingerprints(word)
    hit = np.isin(hashes, index.known)
    shifts = {(t, int(i) - place) for h, i in zip(hashes[hit], at[hit])
              for t, place in index.places[int(h)]}
    found = []
    for t, shift in sorted(shifts):
        template = index.texts[t]
        matched, first, last = align(template, word, shift, band)
        if matched >= min_share * len(template):
            found.append((matched, matched / len(template), first, last, index.names[t]))
    found.sort(key=lambda f: (-f[0], -f[1], f[2], f[4]))
    taken: list[tuple] = []
    for f in found:
        if all(f[3] <= g[2] or f[2] >= g[3] for g in taken):
            taken.append(f)
    text = lambda n: len(data[:n].decode("utf-8", "surrogatepass"))
    return [(f[4], f[1], text(start[f[2]]), text(end[f[3] - 1]))
            for f in sorted(taken, key=lambda f: f[2])]


def find_licenses(documents: DataFrame, templates: dict[str, list[str]] = TEMPLATES,
                  min_share: float = 0.8, band: int = 8) -> DataFrame:
    """Rows (doc_id, license, share, first, last) of the notices in documents (doc_id, text).

    share is the part of the template's words found in order; the notice stands in the characters
    from first (counted from 0) up to last. Of notices that overlap, the one with more matching
    words counts. Documents without a notice, null and empty texts have no row. Templates are
    arguments of a few kilobytes and go to all tasks. Other columns are not read.
    """
    index = Index(templates)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for ids, texts in chunks(frame["doc_id"], frame["text"]):
                edge = np.cumsum([0] + [len(t) + 1 for t in texts])
                word, start, end = words(b"\n".join(texts))
                cut_at = np.searchsorted(start, edge)
                for i, data, a, b, base in zip(ids, texts, cut_at, cut_at[1:], edge):
                    rows += [(i, *n) for n in notices(data, word[a:b], start[a:b] - base,
                                                      end[a:b] - base, index, min_share, band)]
            yield pd.DataFrame(rows, columns=["doc_id", "license", "share", "first", "last"])

    return documents.select("doc_id", "text").mapInPandas(
        run, "doc_id bigint, license string, share double, first bigint, last bigint")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every license notice in the documents."""
    return find_licenses(spark.read.parquet(f"{folder}/documents.parquet"))
