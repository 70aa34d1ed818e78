"""Removal of passages that an earlier document already holds, by sorting suffixes.

Any two equal strings of `length` bytes contain the same lowest-hashed gram.  So each text
is cut into runs of neighbouring strings that share their lowest gram, and only runs whose
gram also occurs elsewhere are compared: they meet by gram, and their suffixes are sorted to
find, for each string, the smallest id of a document that holds it.

Texts are dealt into chunks of a fixed size.  A chunk sends each gram and each distinct run
once, however often it repeats there, and gets an answer for it.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spindlewise.sources.tables import read_table

LENGTH = 50                # bytes of a string that counts as repeated
GRAM = 20                  # bytes of the grams that runs are keyed by
SHALLOW = 16               # bytes that are sorted by words before the tries take over
CHUNK_BYTES = 8 << 20      # text of one chunk
CHUNKS_PER_SHARD = 4       # grams of so much text meet in one group
PIECE_BYTES = 1 << 20      # text that is hashed at a time
PART_BYTES = 8 << 20       # contents of runs that are compared at a time
MIX = [np.uint64(m) for m in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)]

GRAMS = "chunk long, shard long, grams binary, repeated binary"
SHARED = "chunk long, shard long, shared binary"
RUNS = "chunk long, shard long, runs binary, grams binary, sizes binary, bytes binary, first_ids binary"
ANSWERS = "chunk long, runs binary, parts binary, strings binary, first_ids binary"
RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
NO_ID = np.iinfo(np.int64).min


def words_at(data: np.ndarray, count: int, offset: int) -> np.ndarray:
    """The eight bytes from each of the first `count` positions, as big-endian numbers."""
    return np.ndarray(count, ">u8", data, offset, (1,)).astype(np.uint64)


def hashed_runs(texts: list[bytes], length: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, first string, last string and lowest gram of each run, by position in the text."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    ends = np.cumsum(sizes)
    count = int(sizes.sum()) - length + 1
    none = np.zeros(0, np.int64)
    if count <= 0:
        return none, none, none, none.astype(np.uint64)
    data = np.frombuffer(b"".join([*texts, bytes(8)]), np.uint8)
    span = length - gram + 1
    grams = count + span - 1
    hashes = np.zeros(grams, np.uint64)
    for mix, offset in zip(MIX, [*range(0, gram - 8, 8), gram - 8]):
        hashes = (hashes ^ words_at(data, grams, offset)) * mix
        hashes ^= hashes >> np.uint64(29)
    hashes *= MIX[0]
    lowest, covered = hashes, 1
    while covered < span:
        step = min(covered, span - covered)
        lowest = np.minimum(lowest[:len(lowest) - step], lowest[step:])
        covered += step
    text = np.repeat(np.arange(len(texts)), sizes)[:count]
    whole = np.arange(count) + length <= ends[text]
    edge = np.concatenate(([True], (lowest[1:] != lowest[:-1]) | (text[1:] != text[:-1]), [True]))
    first = np.flatnonzero(edge[:-1] & whole)
    # a run ends before the next edge or where the text has no whole string left
    edges = np.flatnonzero(edge)
    last = np.minimum(edges[np.searchsorted(edges, first, "right")] - 1, ends[text[first]] - length)
    begin = (ends - sizes)[text[first]]
    return text[first], first - begin, last - begin, lowest[first]


class Chunk:
    """The texts of a chunk in the order of their ids, and their runs."""

    def __init__(self, table: pa.Table, length: int, gram: int):
        ids = table["doc_id"].fill_null(int(NO_ID)).to_numpy()
        order = np.argsort(ids, kind="stable")
        self.ids, texts = ids[order], table["text"]
        self.texts = [texts[i].as_py() or b"" for i in order.tolist()]
        self.length, found, start, size = length, [], 0, 0
        for i, text in enumerate(self.texts):
            size += len(text)
            if size >= PIECE_BYTES or i == len(self.texts) - 1:
                text, first, last, lowest = hashed_runs(self.texts[start:i + 1], length, gram)
                found.append((text + start, first, last, lowest))
                start, size = i + 1, 0
        self.text, self.first, self.last, self.gram = map(np.concatenate, zip(*found))

    def grams(self) -> tuple[np.ndarray, np.ndarray]:
        """The distinct grams, and whether each occurs in several documents of the chunk."""
        order = np.argsort(self.gram, kind="stable")
        grams, starts = np.unique(self.gram[order], return_index=True)
        if not len(grams):
            return grams, np.zeros(0, bool)
        ids = self.ids[self.text[order]]
        return grams, np.minimum.reduceat(ids, starts) < np.maximum.reduceat(ids, starts)

    def content(self, run: int) -> bytes:
        return self.texts[self.text[run]][self.first[run]:self.last[run] + self.length]


def shard_of(grams: np.ndarray, shards: int) -> np.ndarray:
    return ((grams * MIX[3] >> np.uint64(33)) % np.uint64(shards)).astype(np.int64)


def table_of(schema: pa.Schema, rows: list[tuple]) -> pa.Table:
    return pa.table([pa.array(column, field.type) for column, field in
                     zip(zip(*rows) if rows else [[]] * len(schema), schema)], schema=schema)


def arrow_schema(ddl: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "binary": pa.binary(), "string": pa.string()}
    return pa.schema([(name, kinds[kind]) for name, kind in map(str.split, ddl.split(", "))])


def by_shard(grams: np.ndarray, shards: int) -> list[tuple[int, np.ndarray]]:
    """The shards of the grams in use, each with the places of its grams in order."""
    shard = shard_of(grams, shards)
    order = np.argsort(shard, kind="stable")
    present, starts = np.unique(shard[order], return_index=True)
    return list(zip(present.tolist(), np.split(order, starts[1:])))


def first_holders(contents: list[bytes], ids: np.ndarray, length: int) -> list[np.ndarray]:
    """For every string of `length` bytes in each content, the smallest id that holds it."""
    counts = np.array([len(c) - length + 1 for c in contents])
    begins = np.cumsum([0] + [len(c) for c in contents])[:-1]
    owner = np.repeat(np.arange(len(contents)), counts)
    at = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts) + begins[owner]
    order, group = sort_suffixes(b"".join(contents), at, length)
    starts = np.flatnonzero(np.diff(group, prepend=-1))
    least = np.minimum.reduceat(ids[owner[order]], starts)
    found = np.empty(len(at), np.int64)
    found[order] = np.repeat(least, np.diff(np.append(starts, len(at))))
    return np.split(found, np.cumsum(counts)[:-1])


def gram_ranges(grams: list[np.ndarray], parts: int) -> list[list[tuple[int, int]]]:
    """Cut sorted lists of grams at common values into about `parts` ranges of like size.

    Returns the first and last place of every range in each list; equal grams share a range.
    """
    ranked = np.sort(np.concatenate(grams))
    edges = np.unique(ranked[np.arange(1, parts) * len(ranked) // parts]) if len(ranked) else ranked
    places = [[0, *np.searchsorted(own, edges).tolist(), len(own)] for own in grams]
    return [list(zip(own[:-1], own[1:])) for own in places]


def contents_between(data: memoryview, ends: np.ndarray, first: int, last: int) -> list[bytes]:
    """The contents from one place to another of those that lie one after the other in `data`."""
    edges = ends[first:last + 1]
    block, edges = data[edges[0]:edges[-1]].tobytes(), (edges - edges[0]).tolist()
    return [block[start:end] for start, end in zip(edges[:-1], edges[1:])]


def answer_contents(contents: list[list[bytes]], first_ids: list[np.ndarray], grams: list[np.ndarray],
                    length: int) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each list of contents: into how many parts each falls whose strings have the same first
    holder, how many strings each part has, and that holder's id."""
    entries: dict[bytes, int] = {}
    places = [np.array([entries.setdefault(c, len(entries)) for c in own], np.int64) for own in contents]
    every, distinct = np.concatenate(places), list(entries)
    least, keys = np.full(len(distinct), np.iinfo(np.int64).max), np.zeros(len(distinct), np.uint64)
    np.minimum.at(least, every, np.concatenate(first_ids))
    keys[every] = np.concatenate(grams)
    found = [(np.array([len(c) - length + 1]), least[i:i + 1]) for i, c in enumerate(distinct)]
    # contents that are alone with their gram share no string with another one
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    mixed = np.flatnonzero(counts[inverse] > 1)
    if len(mixed):
        for i, holders in zip(mixed.tolist(), first_holders([distinct[i] for i in mixed], least[mixed], length)):
            starts = np.flatnonzero(np.append(True, holders[1:] != holders[:-1]))
            found[i] = np.diff(np.append(starts, len(holders))), holders[starts]
    none = np.zeros(0, np.int64)
    return [(np.array([len(found[i][0]) for i in place], np.int32),
             np.concatenate([none, *(found[i][0] for i in place)]).astype(np.int32),
             np.concatenate([none, *(found[i][1] for i in place)])) for place in map(np.ndarray.tolist, places)]


def sort_suffixes(data: bytes, at: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at the given positions by their first `depth` bytes.

    Down to a shallow depth, eight bytes at a time are one key, and each pass sorts all
    groups that still tie by their next key at once.  Blind tries order the groups whose
    common prefix is longer.  Returns the order, and a number for each place in
    it that changes where the suffix differs from the one before.
    """
    padded = np.frombuffer(data + bytes(8), np.uint8)
    order, group = np.arange(len(at)), np.zeros(len(at), np.int64)
    for offset in range(0, min(SHALLOW, depth - 7), 8):
        words = words_at(padded, len(padded) - 7 - offset, offset)[at[order]]
        ranked = np.lexsort((words, group))
        order, words, group = order[ranked], words[ranked], group[ranked]
        group = np.cumsum(np.append(False, (words[1:] != words[:-1]) | (group[1:] != group[:-1])))
    starts = np.flatnonzero(np.diff(group, prepend=-1))
    sizes = np.diff(np.append(starts, len(at)))
    parts = np.ones(len(at), bool)
    parts[np.flatnonzero(np.diff(group, prepend=-1) == 0)] = False
    for start, size in zip(starts[sizes > 1].tolist(), sizes[sizes > 1].tolist()):
        own = order[start:start + size].tolist()
        leaves = blind_trie([data[i:i + depth] for i in at[own].tolist()])
        order[start:start + size] = [own[i] for leaf in leaves for i in leaf]
        place = start
        for leaf in leaves:
            parts[place] = True
            place += len(leaf)
    return order, np.cumsum(parts)


def blind_trie(strings: list[bytes]) -> list[list[int]]:
    """Order strings of one length by a trie that stores only the bytes where they part.

    A search looks at those bytes alone, so it ends at a leaf that may differ elsewhere;
    one comparison with that leaf then tells where the new string belongs.  Returns the
    places of equal strings together, from the lowest string to the highest.
    """
    size = len(strings[0])
    root: list = [size, strings[0], [0]]  # leaf: size, string, places; node: depth, children
    for place in range(1, len(strings)):
        string, node = strings[place], root
        while node[0] < size:
            children = node[1]
            node = children.get(string[node[0]]) or next(iter(children.values()))
        if node[1] == string:
            node[2].append(place)
            continue
        other = node[1]
        parted = int.from_bytes(string) ^ int.from_bytes(other)
        depth = size - (parted.bit_length() + 7) // 8
        node, above = root, None
        while node[0] < depth:
            above, node = node, node[1][string[node[0]]]
        leaf = [size, string, [place]]
        if node[0] == depth:
            node[1][string[depth]] = leaf
            continue
        fork = [depth, {other[depth]: node, string[depth]: leaf}]
        if above is None:
            root = fork
        else:
            above[1][string[above[0]]] = fork
    leaves, waiting = [], [root]
    while waiting:
        node = waiting.pop()
        if node[0] == size:
            leaves.append(node[2])
        else:
            waiting += [node[1][byte] for byte in sorted(node[1], reverse=True)]
    return leaves


def repeated_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH,
                  gram: int = GRAM, chunk_bytes: int = CHUNK_BYTES, keep_text: bool = False) -> DataFrame:
    """Remove every byte covered by a string of `length` bytes that also starts in a document
    with a smaller id.

    Texts are compared as UTF-8 bytes and as they came, not by what is left of them.
    Returns one row per input row: doc_id, n_bytes, n_removed, n_spans (maximal removed
    stretches) and kept_sha256 (of the bytes that stay); `keep_text` adds those bytes as
    kept.  A NULL text counts as empty.  Rows without an id count as the first documents.
    Rows that share an id never remove each other's text.
    """
    size = docs.agg(F.sum(F.octet_length(F.col(text_col)))).first()[0] or 0
    chunks = 1 + int(size) // chunk_bytes
    shards = 1 + chunks // CHUNKS_PER_SHARD
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text")) \
        .withColumn("chunk", F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(chunks)))
    schemas = {ddl: arrow_schema(ddl) for ddl in (GRAMS, SHARED, RUNS, ANSWERS)}

    def list_grams(table: pa.Table) -> pa.Table:
        chunk = table["chunk"][0].as_py()
        grams, repeated = Chunk(table, length, gram).grams()
        return table_of(schemas[GRAMS], [(chunk, shard, grams[at].tobytes(), repeated[at].tobytes())
                                         for shard, at in by_shard(grams, shards)])

    def mark_shared(table: pa.Table) -> pa.Table:
        blobs = [np.frombuffer(b, np.uint64) for b in table["grams"].to_pylist()]
        grams = np.concatenate(blobs)
        order = np.argsort(grams)
        ranked = grams[order]
        same = np.append(ranked[1:] == ranked[:-1], False)
        shared = np.frombuffer(b"".join(table["repeated"].to_pylist()), bool).copy()
        shared[order[same | np.append(False, same[:-1])]] = True
        # a gram that only repeats within one chunk is flagged there already
        parts = np.split(shared, np.cumsum([len(b) for b in blobs])[:-1])
        return table_of(schemas[SHARED], [(c, s, np.packbits(p).tobytes()) for c, s, p in
                                          zip(table["chunk"].to_pylist(), table["shard"].to_pylist(), parts)])

    def send_runs(table: pa.Table, shared: pa.Table) -> pa.Table:
        own = Chunk(table, length, gram)
        grams, _ = own.grams()
        bits = dict(zip(shared["shard"].to_pylist(), shared["shared"].to_pylist()))
        wanted, rows = np.zeros(len(grams), bool), []
        for shard, at in by_shard(grams, shards):
            wanted[at] = np.unpackbits(np.frombuffer(bits[shard], np.uint8), count=len(at)).astype(bool)
        runs = np.flatnonzero(wanted[np.searchsorted(grams, own.gram)]) if len(grams) else []
        distinct: dict[bytes, int] = {}
        for run in runs:  # in the order of the ids, so the first holder is kept
            distinct.setdefault(own.content(run), int(run))
        kept = np.fromiter(distinct.values(), np.int64, len(distinct))
        contents = list(distinct)
        for shard, at in by_shard(own.gram[kept], shards):
            at = at[np.argsort(own.gram[kept[at]], kind="stable")]
            part = [contents[i] for i in at.tolist()]
            rows.append((table["chunk"][0].as_py(), shard, kept[at].astype(np.int32).tobytes(),
                         own.gram[kept[at]].tobytes(), np.array([len(c) for c in part], np.int32).tobytes(),
                         b"".join(part), own.ids[own.text[kept[at]]].tobytes()))
        return table_of(schemas[RUNS], rows)

    def answer(table: pa.Table) -> pa.Table:
        grams, first_ids = ([np.frombuffer(b, kind) for b in table[name].to_pylist()]
                            for name, kind in (("grams", np.uint64), ("first_ids", np.int64)))
        ends = [np.append(0, np.cumsum(np.frombuffer(b, np.int32), dtype=np.int64)) for b in table["sizes"].to_pylist()]
        data = [memoryview(b.as_buffer()) for b in table["bytes"]]
        found: list[list[tuple]] = [[] for _ in data]
        for cuts in zip(*gram_ranges(grams, sum(map(len, data)) // PART_BYTES + 1)):
            contents = [contents_between(data[i], ends[i], *cut) for i, cut in enumerate(cuts)]
            answers = answer_contents(contents, *([values[i][slice(*cut)] for i, cut in enumerate(cuts)]
                                                  for values in (first_ids, grams)), length)
            for blob, own in zip(found, answers):
                blob.append(own)
        return table_of(schemas[ANSWERS], [
            (chunk, runs, *(np.concatenate(column).tobytes() for column in zip(*own)))
            for chunk, runs, own in zip(table["chunk"].to_pylist(), table["runs"].to_pylist(), found)])

    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        own = Chunk(table, length, gram)
        known: dict[bytes, list[tuple[int, int, int]]] = {}
        for runs, parts, strings, first_ids in zip(*(answers[c].to_pylist() for c in ("runs", "parts", "strings", "first_ids"))):
            strings, first_ids, at = np.frombuffer(strings, np.int32).tolist(), np.frombuffer(first_ids, np.int64).tolist(), 0
            for run, count in zip(np.frombuffer(runs, np.int32), np.frombuffer(parts, np.int32).tolist()):
                offset, found = 0, []
                for n, doc in zip(strings[at:at + count], first_ids[at:at + count]):
                    found.append((offset, offset + n - 1 + length, doc))
                    offset += n
                known[own.content(run)] = found
                at += count
        grams = np.unique(np.concatenate([np.frombuffer(r, np.int32) for r in answers["runs"].to_pylist()] or [np.zeros(0, np.int32)]))
        removed: dict[int, list[tuple[int, int]]] = {}
        for run in np.flatnonzero(np.isin(own.gram, own.gram[grams])).tolist():
            text, first = int(own.text[run]), int(own.first[run])
            for start, end, doc in known[own.content(run)]:
                if doc < own.ids[text]:
                    removed.setdefault(text, []).append((first + start, first + end))
        rows = []
        for i, (doc, text) in enumerate(zip(own.ids.tolist(), own.texts)):
            spans: list[list[int]] = []
            for start, end in removed.get(i, ()):  # in the order of their starts
                if spans and start <= spans[-1][1]:
                    spans[-1][1] = max(spans[-1][1], end)
                else:
                    spans.append([start, end])
            edges = [0, *(edge for span in spans for edge in span), len(text)]
            kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])) if spans else text
            rows.append((None if doc == NO_ID else doc, len(text), len(text) - len(kept), len(spans),
                         hashlib.sha256(kept).hexdigest()) + ((kept,) if keep_text else ()))
        return table_of(result, rows)

    result_ddl = RESULT + ", kept binary" * keep_text
    result = arrow_schema(result_ddl)
    dealt = texts.groupBy("chunk")
    shared = dealt.applyInArrow(list_grams, GRAMS).groupBy("shard").applyInArrow(mark_shared, SHARED)
    runs = dealt.cogroup(shared.groupBy("chunk")).applyInArrow(send_runs, RUNS)
    answers = runs.groupBy("shard").applyInArrow(answer, ANSWERS)
    return dealt.cogroup(answers.groupBy("chunk")).applyInArrow(cut, result_ddl)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages of earlier ones."""
    return repeated_text(read_table(spark, data_dir, "documents"))
