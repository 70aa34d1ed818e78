"""Licence notices in documents, found by a trained paragraph classifier."""

from __future__ import annotations

import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindlewise.sources.tables import read_table

# Usual notices of each licence family.  Short ones stand for every sentence that holds them.
NOTICES = {
    "apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "This project is released under the Apache 2.0 license.",
        "under the Apache License, Version 2.0", "under the Apache License 2.0", "under the Apache 2.0 license",
        "under Apache 2.0", "Apache License Version 2.0", "License: Apache 2.0", "SPDX-License-Identifier: Apache-2.0"],
    "mit": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction",
        "under the MIT License", "under the terms of the MIT License", "under an MIT license", "under MIT license",
        "The MIT License (MIT)", "License: MIT", "MIT License Copyright", "SPDX-License-Identifier: MIT"],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
        "Released under the GNU GPL v3.",
        "under the GNU General Public License", "under the terms of the GNU General Public License",
        "under the GNU GPL", "under the GPL", "under the GPLv2", "under the GPLv3",
        "GNU General Public License Version", "under GPL version", "License: GPL", "SPDX-License-Identifier: GPL"],
    "lgpl": [
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
        "under the GNU Lesser General Public License", "under the terms of the GNU Lesser General Public License",
        "under the GNU LGPL", "under the LGPL", "under the LGPLv3",
        "GNU Lesser General Public License Version", "License: LGPL", "SPDX-License-Identifier: LGPL"],
    "agpl": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
        "under the GNU Affero General Public License", "under the terms of the GNU Affero General Public License",
        "under the GNU AGPL", "under the AGPL", "under the AGPLv3",
        "GNU Affero General Public License Version", "License: AGPL", "SPDX-License-Identifier: AGPL"],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
        "Released under the BSD 3-Clause License.",
        "under the BSD License", "under a BSD-style license", "under the BSD 2-Clause License",
        "under the BSD 3-Clause License", "under the 3-Clause BSD License", "License: BSD", "SPDX-License-Identifier: BSD"],
    "mpl-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License, version 2.0.",
        "under the Mozilla Public License 2.0", "under the MPL 2.0", "Mozilla Public License Version 2.0", "SPDX-License-Identifier: MPL-2.0"],
    "all-rights-reserved": ["All rights reserved.", "Copyright. All rights reserved."],
}
for code, name in {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
                   "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
                   "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}.items():
    NOTICES[f"cc-{code.lower()}"] = [
        f"Licensed under CC {code} 4.0.",
        f"This work is licensed under a Creative Commons {name} 4.0 International License.",
        f"under CC {code}", f"under a Creative Commons {name}", f"under the Creative Commons {name}",
        f"Creative Commons {name} 4.0 International",
        f"SPDX-License-Identifier: CC-{code}"]
UNKNOWN = "unknown"
WORDS = re.compile(rb"[0-9a-z\x80-\xff]+")
COMMENT_MARKS = re.compile(rb"^[\s/*#;%!<|-]+|(?:\s|\*+/|-->)+$")
FEATURES = 1 << 16
BACKGROUND_DOCS = 500   # documents whose paragraphs stand for text that is no notice
VARIANTS = 60           # altered copies of each notice to learn from
SIMILARITY = 0.8        # share of a notice's word pairs that a stretch of text must hold
EVIDENCE, COST = 6.0, 0.3   # the words of the shortest notices add up to 9, after a cost for each
FOUND = "array<struct<paragraph: int, license: string, confidence: double, similarity: double, notice: string>>"


def hashed(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The features of the words and of the word pairs, in order."""
    hashes = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
    pairs = hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + hashes[1:]
    return tuple((h * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(48)).astype(np.int64) for h in (hashes, pairs))


def ngrams(words: list[bytes]) -> np.ndarray:
    """Hashed words and word pairs, each once."""
    return np.unique(np.concatenate(hashed(words)))


def most_in_a_row(values: np.ndarray) -> np.ndarray:
    """The highest sum of consecutive values, by column."""
    sums = np.cumsum(values, axis=0)
    return (sums - np.minimum.accumulate(sums - values, axis=0)).max(axis=0)


def paragraphs(text: bytes) -> Iterator[tuple[int, bytes, list[bytes]]]:
    """Number, text and words of each line that has words."""
    for number, line in enumerate(text.split(b"\n")):
        if words := WORDS.findall(line.lower()):
            yield number, line, words


def blocks(text: bytes) -> Iterator[list[tuple[int, bytes, list[bytes]]]]:
    """Neighbouring lines with words; an empty line, or one of comment marks alone, ends a block."""
    block: list[tuple[int, bytes, list[bytes]]] = []
    for line in paragraphs(text):
        if block and line[0] > block[-1][0] + 1:
            yield block
            block = []
        block.append(line)
    if block:
        yield block


@dataclass
class LicenseModel:
    """Softmax regression over licence families and an unknown class."""

    families: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float
    notices: dict[str, list[set[tuple[bytes, bytes]]]]

    def __post_init__(self):
        self.own = [(family, pairs) for family, notices in self.notices.items() for pairs in notices]
        self.holders = defaultdict(list)
        for number, (_, pairs) in enumerate(self.own):
            for pair in pairs:
                self.holders[pair].append(number)
        # what each feature says for a family and against it being none, and the most it says for any
        self.evidence = self.weights[:, :-1] - self.weights[:, -1:]
        self.strongest = self.evidence.max(axis=1)

    def proposed(self, words: list[bytes]) -> set[str]:
        """The families that the classifier sees anywhere in a text."""
        single, pairs = hashed(words)
        for table in (self.strongest[:, None], self.evidence):  # few texts pass the first
            said = table[single] - COST
            said[:-1] += table[pairs]
            strong = most_in_a_row(said) >= EVIDENCE
            if not strong.any():
                return set()
        return {self.families[i] for i in np.flatnonzero(strong)}

    def classify(self, words: list[bytes]) -> tuple[str, float]:
        features = ngrams(words)
        logits = (self.weights[features].sum(axis=0) / np.sqrt(len(features)) + self.bias) / self.temperature
        best = int(np.argmax(logits))
        return self.families[best], float(1 / np.exp(logits - logits[best]).sum())

    def stretches(self, words: list[bytes], families: set[str]) -> list[tuple[int, float, int, int, str]]:
        """Stretches of words that hold most pairs of a families' notice, those with the most pairs first.

        Each is the number of pairs, their share, first word, end and family.
        """
        pairs = list(zip(words, words[1:]))
        present = Counter(number for pair in self.holders.keys() & set(pairs) for number in self.holders[pair])
        likely = {n for n, count in present.items() if self.own[n][0] in families and count >= SIMILARITY * len(self.own[n][1])}
        if not likely:
            return []
        hits = defaultdict(list)
        for at, pair in enumerate(pairs):
            for number in self.holders.get(pair, ()):
                if number in likely:
                    hits[number].append((at, pair))
        found = []
        for number, places in hits.items():
            family, own = self.own[number]
            held, start = Counter(), 0
            for at, pair in places:
                held[pair] += 1
                # words may be put in, but a notice is not scattered over a long text
                while held[places[start][1]] > 1 or at - places[start][0] > len(own) / SIMILARITY:
                    held[places[start][1]] -= 1
                    start += 1
                count = sum(n > 0 for n in held.values())
                if count >= SIMILARITY * len(own):
                    found.append((count, count / len(own), places[start][0], at + 2, family))
        return sorted(found, key=lambda f: (-f[0], -f[1], f[2]))

    def find(self, text: bytes) -> list[dict]:
        found = []
        for block in blocks(text):
            words = [word for _, _, own in block for word in own]
            families = self.proposed(words)
            if not families:
                continue
            taken, notices = bytearray(len(words)), []
            stretches = self.stretches(words, families)
            line_of = np.repeat(np.arange(len(block)), [len(own) for _, _, own in block]) if stretches else None
            for _, similarity, start, end, family in stretches:
                if any(taken[start:end]):
                    continue
                named, confidence = self.classify(words[start:end])
                if named == family:
                    taken[start:end] = b"\1" * (end - start)
                    notices.append((int(line_of[start]), int(line_of[end - 1]), family, confidence, similarity))
            last: dict[str, list] = {}
            for first, end, family, confidence, similarity in sorted(notices):
                if family in last and first <= last[family][1]:  # one notice, as they share a line
                    known = last[family]
                    known[1:] = max(known[1], end), max(known[2], confidence), max(known[3], similarity)
                    continue
                last[family] = [first, end, confidence, similarity]
                found.append((block, family, last[family]))
        return [{"paragraph": block[first][0], "license": family, "confidence": confidence, "similarity": similarity,
                 "notice": b" ".join(COMMENT_MARKS.sub(b"", line) for _, line, _ in block[first:end + 1]).decode()}
                for block, family, (first, end, confidence, similarity) in found]


def learn_licenses(background: list[bytes], seed: int = 0) -> LicenseModel:
    """Train on altered notices against paragraphs of other text.

    Altered copies lose or gain a few words.  Notices in random word order and the
    background are the unknown class.  A fifth of the rows is kept back to set the temperature,
    which makes the confidence match how often the class is right.
    """
    rng, families = np.random.default_rng(seed), [*NOTICES, UNKNOWN]
    split = {family: [WORDS.findall(n.lower().encode()) for n in notices] for family, notices in NOTICES.items()}
    pairs = {family: [set(zip(words, words[1:])) for words in notices] for family, notices in split.items()}
    known = set().union(*(own for notices in pairs.values() for own in notices))
    other = [words for text in background for _, _, words in paragraphs(text)
             if len(known & set(zip(words, words[1:]))) < 2]
    filler = [word for words in other for word in words] or [b"word"]
    rows, labels = [ngrams(words) for words in other], [len(NOTICES)] * len(other)
    for label, notices in enumerate(split.values()):
        for words in notices:
            for copy in range(VARIANTS):
                own = [w for w in words if copy == 0 or rng.random() > 0.05]
                extra = [filler[i] for i in rng.integers(len(filler), size=rng.integers(0, 5))]
                rows.append(ngrams(own + extra if copy % 2 else extra + own))
                labels.append(label)
                if copy % 4 == 0 and len(words) > 3:
                    rows.append(ngrams([words[i] for i in rng.permutation(len(words))[:len(words) // 2]]))
                    labels.append(len(NOTICES))
    order = rng.permutation(len(rows))
    held = order[:len(rows) // 5]
    weights, bias = np.zeros((FEATURES, len(families))), np.zeros(len(families))
    square = np.full((FEATURES, 1), 1e-6)
    logits = lambda i: weights[rows[i]].sum(axis=0) / np.sqrt(max(len(rows[i]), 1)) + bias
    for _ in range(5):
        for i in rng.permutation(order[len(rows) // 5:]):
            own = logits(i)
            error = np.exp(own - own.max())
            error /= error.sum()
            error[labels[i]] -= 1
            step = error / np.sqrt(max(len(rows[i]), 1))
            square[rows[i]] += step @ step
            weights[rows[i]] -= 0.5 * step / np.sqrt(square[rows[i]])
            bias -= 0.02 * error
    tested = np.array([logits(i) for i in held])

    def loss(temperature: float) -> float:
        scaled = tested / temperature
        top = scaled.max(axis=1)
        return float(np.mean(top + np.log(np.exp(scaled - top[:, None]).sum(axis=1))
                             - scaled[np.arange(len(held)), np.array(labels)[held]]))
    return LicenseModel(families, weights.astype(np.float32), bias, min((0.25, 0.5, 1.0, 2.0, 4.0), key=loss), pairs)


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  background_docs: int = BACKGROUND_DOCS) -> DataFrame:
    """Licence notices, also those that are wrapped over several lines or stand within a text.

    Lines are joined up to an empty one.  The classifier names the families that it sees among
    their words; a prediction counts where a stretch of words holds most word pairs of a usual
    notice of that family and is, taken alone, of that family too.  Texts of `background_docs`
    documents, drawn by a hash of their id, teach it what is no notice.

    Returns one row per notice: doc_id, paragraph (number of its first line, from 0), license,
    confidence, similarity and notice (its lines, without comment marks).  Documents without one, NULL and empty texts included, have no row.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    # only ids are ranked; `background_docs` bounds what is broadcast and what comes back
    chosen = docs.where(F.col(text_col).isNotNull()).select(F.col(id_col).alias("doc_id")) \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(background_docs).distinct()
    drawn = texts.join(F.broadcast(chosen), "doc_id", "left_semi").orderBy("doc_id", "text").limit(background_docs)
    model = learn_licenses([bytes(row.text) for row in drawn.collect()])

    @F.arrow_udf(FOUND)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("paragraph", pa.int32()), ("license", pa.string()), ("confidence", pa.float64()),
                                   ("similarity", pa.float64()), ("notice", pa.string())]))
        for batch in batches:
            yield pa.array([model.find(text.as_py() or b"") for text in batch], kind)

    return texts.select("doc_id", F.explode(scan(F.col("text"))).alias("found")).select("doc_id", "found.*")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence notices of all documents."""
    return find_licenses(read_table(spark, data_dir, "documents"))
