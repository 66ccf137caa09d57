"""License notices in texts, retrieved by MinHash bands and verified by shingle containment.

Every run of words that could hold a template is a window; windows start at every word and
have power-of-two lengths, so they overlap fully. A window and a template that share a band
of MinHash values make the template a candidate there. A window that covers the matching
part of a template has a Jaccard similarity of at least ``MIN_CONTAINED / (2 + 1 -
MIN_CONTAINED)`` = 0.36 with it, so 24 bands of one value each miss it with a probability
below 0.00003. Candidates count only if enough of the template's shingles are really there, and
so are the words that tell the license from its relatives. Of different licenses that match the
same words, the one that matches most of them stands.

A window can share a template's minimum only if it holds the very shingle that has it, so
windows are formed only around those shingles.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpflow.llm.hashing import mix, shingle_hashes, word_hashes
from chirpflow.llm.tables import read_table
from chirpflow.session import ship_package

SHINGLE = 5
BANDS = 24
MIN_CONTAINED = 0.8

_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met")
_BSD_CLAUSES = (
    ": 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the "
    "following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.")

# Notices that license texts ask authors to use, and common short forms, by SPDX identifier.
TEMPLATES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
        'software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR '
        "CONDITIONS OF ANY KIND, either express or implied."],
    "MIT": [
        "Released under the MIT License",
        "Licensed under the MIT License",
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and '
        'associated documentation files (the "Software"), to deal in the Software without restriction'],
    "GPL-3.0": [
        "licensed under the GNU General Public License, version 3",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "General Public License as published by the Free Software Foundation, either version 3 of the License"],
    "GPL-2.0": [
        "licensed under the GNU General Public License, version 2",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU "
        "General Public License as published by the Free Software Foundation; either version 2 of the License"],
    "AGPL-3.0": [
        "licensed under the GNU Affero General Public License, version 3",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
        "General Public License as published by the Free Software Foundation, either version 3 of the License"],
    "LGPL-3.0": [
        "licensed under the GNU Lesser General Public License, version 3",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation, either version 3 of the License"],
    "LGPL-2.1": [
        "licensed under the GNU Lesser General Public License, version 2.1",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation; either version 2.1 of the License"],
    # The first sentence alone does not tell which of the BSD licenses it is.
    "BSD": [_BSD],
    "BSD-2-Clause": [_BSD + _BSD_CLAUSES],
    "BSD-3-Clause": [
        _BSD + _BSD_CLAUSES + " 3. Neither the name of the copyright holder nor the names of its contributors may be "
        "used to endorse or promote products derived from this software without specific prior written permission."],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."],
    "CC-BY-NC-4.0": [
        "Licensed under CC BY-NC 4.0",
        "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-4.0": [
        "Licensed under CC BY 4.0",
        "licensed under a Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": [
        "Licensed under CC BY-SA 4.0",
        "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
}

# Words that tell a license from its relatives. A notice needs those that its template has.
MARKS = {
    "Apache-2.0": ["apache license version 2 0"],
    "GPL-3.0": ["gnu general public license", "version 3"],
    "GPL-2.0": ["gnu general public license", "version 2"],
    "AGPL-3.0": ["affero general public license", "version 3"],
    "LGPL-3.0": ["lesser general public license", "version 3"],
    "LGPL-2.1": ["lesser general public license", "version 2 1"],
    "BSD-3-Clause": ["neither the name"],
    "CC-BY-NC-4.0": ["cc by nc 4 0", "attribution noncommercial 4 0"],
    "CC-BY-4.0": ["cc by 4 0", "attribution 4 0"],
    "CC-BY-SA-4.0": ["cc by sa 4 0", "attribution sharealike 4 0"],
}

# Lower-cases ASCII letters and turns ASCII punctuation into spaces, so that neither matters.
_PLAIN = bytes(ord(" ") if i < 128 and not chr(i).isalnum() else ord(chr(i).lower()) if i < 128 else i
               for i in range(256))


def _shingles(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes and word hashes in order."""
    words = word_hashes(text.encode("utf-8", "replace").translate(_PLAIN))
    return shingle_hashes(words, SHINGLE), words


def _holds(words: np.ndarray, phrase: np.ndarray) -> bool:
    """Whether the words of ``phrase`` follow each other somewhere in ``words``."""
    n = len(words) - len(phrase) + 1
    return n > 0 and bool(np.logical_and.reduce([words[i:i + n] == w for i, w in enumerate(phrase)]).any())


@dataclass(frozen=True)
class Templates:
    """Shingle sets of the templates and, per window length, their MinHash values."""

    names: list[str]
    shingles: list[np.ndarray]
    places: list[np.ndarray]  # where in the template each shingle is first and last
    marks: list[list[np.ndarray]]
    minima: dict[int, list[tuple[int, np.ndarray]]]  # window length -> (template, value per band)
    anchors: np.ndarray  # shingles that have a template's minimum in some band
    anchored: np.ndarray  # whether an anchor has these lowest 16 bits

    @classmethod
    def build(cls, texts: dict[str, list[str]]) -> Templates:
        names, sets, places, marks, minima, anchors = [], [], [], [], {}, []
        for name, variants in texts.items():
            for text in variants:
                hashes, words = _shingles(text)
                last = len(hashes) - 1 - np.unique(hashes[::-1], return_index=True)[1]
                hashes, first = np.unique(hashes, return_index=True)
                places.append(np.stack([first, last]))
                marks.append([m for m in (_shingles(mark)[1] for mark in MARKS.get(name, ())) if _holds(words, m)])
                length = 1 << (len(hashes) - 1).bit_length()
                ordered = np.stack([_band(hashes, b) for b in range(BANDS)])
                minima.setdefault(length, []).append((len(names), ordered.min(axis=1)))
                anchors.append(hashes[ordered.argmin(axis=1)])
                names.append(name)
                sets.append(hashes)
        anchors = np.unique(np.concatenate(anchors))
        anchored = np.zeros(1 << 16, bool)
        anchored[anchors & np.uint64(0xFFFF)] = True
        return cls(names, sets, places, marks, minima, anchors, anchored)

    def candidates(self, hashes: np.ndarray) -> set[int]:
        """Templates that share a band with some window of the shingles."""
        places = np.flatnonzero(self.anchored[hashes & np.uint64(0xFFFF)])
        places = places[np.isin(hashes[places], self.anchors)]
        if not len(places):
            return set()
        longest = max(self.minima)
        return set().union(*(
            self._sharing_a_band(hashes[max(0, run[0] - longest + 1):run[-1] + longest])
            for run in np.split(places, np.flatnonzero(np.diff(places) > 2 * longest) + 1)))

    def _sharing_a_band(self, hashes: np.ndarray) -> set[int]:
        found: set[int] = set()
        longest = max(self.minima)
        for b in range(BANDS):
            least, length = _band(hashes, b), 1
            while True:
                for template, values in self.minima.get(length, ()):
                    if template not in found and (least == values[b]).any():
                        found.add(template)
                if length >= longest:
                    break
                # The minimum of a window of twice the length; those at the end are cut short.
                if length < len(least):
                    least = np.append(np.minimum(least[:-length], least[length:]), least[-length:])
                length *= 2
        return found

    def find(self, text: str | None) -> list[tuple[str, int, int]]:
        """``(license, first word, word after the last)`` of each notice, in order. Words are
        runs of letters and digits; overlapping notices of one license count as one."""
        if not text:
            return []
        hashes, words = _shingles(text)
        if not len(hashes):
            return []
        found = []
        for template in self.candidates(hashes):
            wanted = self.shingles[template]
            places = np.flatnonzero(np.isin(hashes, wanted))
            first, last = self.places[template][:, np.searchsorted(wanted, hashes[places])]
            # Matches further apart than the template is long belong to different notices, and so do
            # those where the template goes back by more than a sixth.
            apart = (np.diff(places) > len(wanted)) | (6 * (first[:-1] - last[1:]) > len(wanted))
            for run in np.split(places, np.flatnonzero(apart) + 1):
                matched, start, end = len(np.unique(hashes[run])), int(run[0]), int(min(run[-1] + SHINGLE, len(words)))
                if matched >= MIN_CONTAINED * len(wanted) and all(
                        _holds(words[start:end], mark) for mark in self.marks[template]):
                    found.append((-matched, start, end, self.names[template]))
        spans, taken = [], np.full(len(words), -1)
        for _, start, end, name in sorted(found):
            owners = set(taken[start:end].tolist()) - {-1}
            if all(spans[i][0] == name for i in owners):
                taken[start:end] = len(spans)
                spans.append((name, start, end))
        merged: list[tuple[str, int, int]] = []
        for name, start, end in sorted(spans):
            if merged and merged[-1][0] == name and start <= merged[-1][2]:
                merged[-1] = (name, merged[-1][1], max(end, merged[-1][2]))
            else:
                merged.append((name, start, end))
        return sorted(merged, key=lambda s: (s[1], s[0]))


def _band(hashes: np.ndarray, band: int) -> np.ndarray:
    """One random order of the shingles."""
    return mix(hashes ^ np.uint64((band + 1) * 0x9E3779B97F4A7C15 % (1 << 64)))


def license_spans(spark: SparkSession, text: Column | str,
                  templates: dict[str, list[str]] | None = None) -> Column:
    """Array of ``(license, first_word, end_word)`` of a text column; empty for null texts.
    ``templates`` maps license names to the texts of their notices."""
    ship_package(spark)
    known = Templates.build(templates or TEMPLATES)

    @F.pandas_udf("array<struct<license:string,first_word:long,end_word:long>>")
    def spans(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([[{"license": k, "first_word": a, "end_word": b} for k, a, b in known.find(t)]
                             for t in texts], dtype=object)

    return spans(text)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License notices of every document: their number, the distinct licenses in alphabetical
    order, and where they are."""
    docs = read_table(spark, folder, "documents")
    found = docs.select("doc_id", license_spans(spark, "text").alias("notices"))
    return found.select("doc_id", F.size("notices").cast("long").alias("n_notices"),
                        F.array_sort(F.array_distinct(F.col("notices.license"))).alias("licenses"), "notices")
