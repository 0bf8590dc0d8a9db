"""Removal of passages that already occur earlier in a corpus.

A passage is a window of ``length`` words.  A word goes if some window over it
also starts earlier: in a text of smaller id, or earlier in the same text.

Difference cover: word positions whose remainder modulo 13 is 0, 1, 3 or 9 are
anchors.  For any two positions there is a shift below 13 that takes both to an
anchor, so two equal windows always share an anchor at the same place within
them.  Only the short windows at anchors are compared across the corpus.  Where
an anchor occurs twice, the match is extended: the full windows over it, and
no others, are compared next.

Texts are dealt by a hash of their id into groups of bounded size.  Each group
sends every hash at most once, so a passage that a third of all texts hold
costs one entry per group, not one per text.  Equal windows are recognised by
a 96-bit hash.

Null texts hold no words.  Rows of one id count as one text that goes on from
row to row, in the order of their texts; a null id comes first.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketframe.llm.frames import read_table
from marketframe.llm.words import BLOCK_BYTES, NOT_BLANK, TextBlock, Words, find_words, hash_windows, hash_words, text_blocks

LENGTH = 20
PERIOD = 13
COVER = (0, 1, 3, 9)
GROUP_BYTES = 8 << 20
_SHARE = "share int, grp long, payload binary"
_IS_ANCHOR = np.isin(np.arange(PERIOD), COVER)


class _Group:
    """A group's texts in id order.  Their words are found again block by block, so only what a step keeps is held for the whole group."""

    def __init__(self, texts: pa.Table):
        self.rows = texts.sort_by([("__order", "ascending"), ("__text", "ascending")])
        self.ids = self.rows["__order"].to_numpy()

    def blocks(self) -> Iterator[tuple[TextBlock, Words]]:
        for block in text_blocks(self.rows["__text"], BLOCK_BYTES):
            yield block, find_words(block, NOT_BLANK)

    def hashed(self) -> Iterator[_Block]:
        for block, words in self.blocks():
            yield _Block(block.first, words.bounds, hash_words(block.data, words))


class _Block:
    """Word hashes of some of a group's texts, the first of them its text number ``first``."""

    def __init__(self, first: int, bounds: np.ndarray, hashes: np.ndarray):
        self.first, self.bounds, self.hashes = first, bounds, hashes
        self.owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))

    def inside(self, length: int) -> np.ndarray:
        """Whether ``length`` words from each word on lie in one text."""
        at = np.arange(max(len(self.hashes) - length + 1, 0))
        return at + length <= self.bounds[self.owner[at] + 1]

    def anchors(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and hashes of the short windows at anchors."""
        at = np.flatnonzero(self.inside(length - PERIOD + 1))
        at = at[_IS_ANCHOR[(at - self.bounds[self.owner[at]]) % PERIOD]]
        return at, hash_windows(self.hashes, length - PERIOD + 1)[at]

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        at = np.flatnonzero(self.inside(length))
        return at, hash_windows(self.hashes, length)[at], hash_windows(self.hashes, length, 1)[at].astype(np.uint32)


def _joined(parts: list[np.ndarray], kind: type) -> np.ndarray:
    return np.concatenate(parts or [np.zeros(0, kind)])


def _deal(group: int, shares: int, hashes: np.ndarray, *more: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Send sorted hashes and what belongs to them to the shares of the hash space."""
    share = (hashes >> np.uint64(32)).astype(np.int64) * shares >> 32
    starts = np.flatnonzero(np.r_[True, share[1:] != share[:-1]][: len(share)])
    payloads = [b"".join(part[s:e].tobytes() for part in (hashes, *more)) for s, e in zip(starts, np.r_[starts[1:], len(share)])]
    yield pa.RecordBatch.from_arrays([pa.array(share[starts], pa.int32()), pa.array([group] * len(starts), pa.int64()), pa.array(payloads, pa.binary())],
                                     names=["share", "grp", "payload"])


def _collected(payloads: pa.Table, *kinds: type) -> list[np.ndarray]:
    """Join the parts of all payloads of a table."""
    width = sum(np.dtype(k).itemsize for k in kinds)
    out: list[list[np.ndarray]] = [[] for _ in kinds]
    for payload in payloads["payload"].to_pylist():
        n, at = len(payload) // width, 0
        for part, kind in zip(out, kinds):
            part.append(np.frombuffer(payload, kind, n, at))
            at += n * np.dtype(kind).itemsize
    return [np.concatenate(part or [np.zeros(0, kind)]) for part, kind in zip(out, kinds)]


def _answer(share: int, groups: np.ndarray, *parts: np.ndarray) -> pa.Table:
    """Entries sent back to their groups."""
    order = np.argsort(groups, kind="stable")
    found, cuts = np.unique(groups[order], return_index=True)
    ends = np.r_[cuts[1:], len(groups)]
    payloads = [b"".join(part[order[s:e]].tobytes() for part in parts) for s, e in zip(cuts, ends)]
    return pa.table({"share": pa.array([share] * len(found), pa.int32()), "grp": pa.array(found, pa.int64()), "payload": pa.array(payloads, pa.binary())})


def _groups_of(payloads: pa.Table, width: int) -> np.ndarray:
    return np.repeat(payloads["grp"].to_numpy(), [len(p) // width for p in payloads["payload"].to_pylist()])


def _in_sorted(values: np.ndarray, among: np.ndarray) -> np.ndarray:
    at = np.searchsorted(among, values)
    out = at < len(among)
    out[out] = among[at[out]] == values[out]
    return out


def mark_repeats(texts: DataFrame, apply, schema: StructType | str, doc_id: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """Find the words to remove and hand each group to ``apply``.

    ``doc_id`` is a column of integers.  ``apply(rows, blocks, removed, bounds)`` gets a group's rows (with all columns of ``texts``), their texts in blocks with
    word spans, a mark for every word, and the words' bounds by text; it returns a table of ``schema``.
    """
    if length < PERIOD + 2:
        raise ValueError(f"length must be at least {PERIOD + 2} words")
    size = texts.agg(F.sum(F.octet_length(text))).first()[0] or 0
    n_groups = max(1, -(-size // GROUP_BYTES))
    shares = min(n_groups, (1 << 31) - 1)  # a share of the hash space stays as small as a group, however large the corpus
    rank = F.col(doc_id).cast("long")
    dealt = texts.withColumns({"__order": F.coalesce(rank, F.lit(-(1 << 63))), "__text": F.coalesce(F.col(text), F.lit("")),
                               "__group": F.pmod(F.xxhash64(F.col(doc_id)), F.lit(n_groups))}).repartition("__group")

    def send_anchors(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        hashes = _joined([block.anchors(length)[1] for block in _Group(rows).hashed()], np.uint64)
        found, count = np.unique(hashes, return_counts=True)
        yield from _deal(rows["__group"][0].as_py(), shares, found, (count > 1).astype(np.uint8))

    def repeated_anchors(payloads: pa.Table) -> pa.Table:
        hashes, twice = _collected(payloads, np.uint64, np.uint8)
        groups = _groups_of(payloads, 9)
        order = np.argsort(hashes, kind="stable")
        hashes, twice, groups = hashes[order], twice[order].astype(bool), groups[order]
        same = hashes[1:] == hashes[:-1]
        keep = twice | np.r_[same, False][: len(hashes)] | np.r_[False, same][: len(hashes)]
        return _answer(payloads["share"][0].as_py(), groups[keep], hashes[keep])

    def send_windows(rows: pa.Table, payloads: pa.Table) -> Iterator[pa.RecordBatch]:
        if not len(payloads):
            return
        group, repeated = _Group(rows), np.sort(_collected(payloads, np.uint64)[0])
        parts = []
        for block in group.hashed():
            at, anchors = block.anchors(length)
            hot = np.zeros(len(block.hashes) + 1, np.int64)
            hot[at[_in_sorted(anchors, repeated)]] = 1
            before = np.r_[0, np.cumsum(hot)]
            at, hashes, more = block.windows(length)
            # A window starting at s holds the anchors s .. s + PERIOD - 1.
            over = before[at + PERIOD] > before[at]
            parts.append((hashes[over], more[over], group.ids[block.first + block.owner[at[over]]]))
        hashes, more, ids = (_joined(list(part), kind) for part, kind in zip(zip(*parts), (np.uint64, np.uint32, np.int64)))
        order = np.lexsort((more, hashes))  # equal windows stay in the order of their texts
        hashes, more, ids = hashes[order], more[order], ids[order]
        first = np.r_[True, (hashes[1:] != hashes[:-1]) | (more[1:] != more[:-1])][: len(hashes)]
        yield from _deal(rows["__group"][0].as_py(), shares, hashes[first], more[first], ids[first])

    def earlier_elsewhere(payloads: pa.Table) -> pa.Table:
        hashes, more, ids = _collected(payloads, np.uint64, np.uint32, np.int64)
        groups = _groups_of(payloads, 20)
        order = np.lexsort((ids, more, hashes))
        hashes, more, groups = hashes[order], more[order], groups[order]
        later = np.r_[False, (hashes[1:] == hashes[:-1]) & (more[1:] == more[:-1])][: len(hashes)]
        return _answer(payloads["share"][0].as_py(), groups[later], hashes[later], more[later])

    def remove(rows: pa.Table, payloads: pa.Table) -> pa.Table:
        group = _Group(rows)
        starts, keys, bounds = [], [], [np.zeros(1, np.int64)]
        for block in group.hashed():
            at, hashes, more = block.windows(length)
            starts.append(at + bounds[-1][-1])
            keys.append(hashes ^ (more.astype(np.uint64) << np.uint64(32)))
            bounds.append(block.bounds[1:] + bounds[-1][-1])
        at, key, bounds = _joined(starts, np.int64), _joined(keys, np.uint64), np.concatenate(bounds)
        del starts, keys
        order = np.argsort(key, kind="stable")
        again = np.zeros(len(at), dtype=bool)
        again[order[1:]] = key[order[1:]] == key[order[:-1]]
        del order
        if len(payloads):
            found = _collected(payloads, np.uint64, np.uint32)
            again |= _in_sorted(key, np.sort(found[0] ^ (found[1].astype(np.uint64) << np.uint64(32))))
        del key
        # Each position starts one window at most.
        change = np.zeros(bounds[-1] + 1, np.int32)
        change[at[again]] += 1
        change[at[again] + length] -= 1
        return apply(group.rows, group.blocks(), np.cumsum(change, dtype=np.int32)[:-1] > 0, bounds)

    anchors = dealt.groupBy("__group").applyInArrow(lambda rows: pa.Table.from_batches(list(send_anchors(rows))), _SHARE)
    shared = anchors.groupBy("share").applyInArrow(repeated_anchors, _SHARE)
    empty = pa.schema([("share", pa.int32()), ("grp", pa.int64()), ("payload", pa.binary())])
    windows = dealt.groupBy("__group").cogroup(shared.groupBy("grp")).applyInArrow(
        lambda rows, payloads: pa.Table.from_batches(list(send_windows(rows, payloads)), empty), _SHARE)
    later = windows.groupBy("share").applyInArrow(earlier_elsewhere, _SHARE)
    return dealt.groupBy("__group").cogroup(later.groupBy("grp")).applyInArrow(remove, schema)


def _kept_parts(block: TextBlock, words, first_word: int, last_word: int, removed: np.ndarray) -> list[tuple[int, int]]:
    """Byte spans of the runs of kept words ``first_word:last_word`` (of the block), with the white space inside them."""
    kept = np.flatnonzero(~removed)
    if not len(kept):
        return []
    new = np.r_[True, np.diff(kept) != 1]
    firsts, lasts = kept[new], kept[np.r_[new[1:], True]]
    return list(zip(words.starts[first_word + firsts].tolist(), words.ends[first_word + lasts].tolist()))


def summarise_removal(texts: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """Per row: its id, ``n_words``, ``n_removed`` and the SHA-256 of the kept words joined by one blank."""
    texts = texts.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()

    def summary(rows, blocks, removed, bounds) -> pa.Table:
        words_of, gone, digests = [], [], []
        row = 0
        for block, words in blocks:
            data = block.data.tobytes()
            for i in range(len(block.offsets) - 1):
                s, e = bounds[row], bounds[row + 1]
                mask = removed[s:e]
                if mask.any():
                    parts = _kept_parts(block, words, words.bounds[i], words.bounds[i + 1], mask)
                    kept = b" ".join(b" ".join(data[a:b].split()) for a, b in parts)
                else:
                    kept = b" ".join(data[block.offsets[i]: block.offsets[i + 1]].split())
                words_of.append(int(e - s))
                gone.append(int(mask.sum()))
                digests.append(hashlib.sha256(kept).hexdigest())
                row += 1
        return pa.table({"doc_id": rows["doc_id"], "n_words": pa.array(words_of, pa.int64()), "n_removed": pa.array(gone, pa.int64()),
                         "kept_sha256": pa.array(digests, pa.string())})

    return mark_repeats(texts, summary, f"doc_id {kind}, n_words long, n_removed long, kept_sha256 string", length=length)


def remove_repeated_passages(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """The documents without the passages that occur earlier, with their columns.

    Kept passages keep their own white space and are joined by a line break.  A
    document of which nothing is left goes; one that loses nothing is unchanged.
    A column ``n_chars`` follows the new text.
    """
    names, kinds = documents.columns, documents.schema

    def cut(rows, blocks, removed, bounds) -> pa.Table:
        texts, keep, row = [], [], 0
        olds = rows[text]
        for block, words in blocks:
            data = block.data.tobytes()
            for i in range(len(block.offsets) - 1):
                mask = removed[bounds[row]: bounds[row + 1]]
                if mask.any():
                    parts = _kept_parts(block, words, words.bounds[i], words.bounds[i + 1], mask)
                    texts.append(b"\n".join(data[a:b] for a, b in parts).decode())
                else:
                    texts.append(olds[row].as_py())
                keep.append(not mask.any() or not mask.all())
                row += 1
        new = pa.array(texts, pa.string())
        out = rows.select(names)
        out = out.set_column(names.index(text), text, new)
        if "n_chars" in names:
            changed = pa.array([None if t is None else len(t) for t in texts], pa.int64())
            old = out["n_chars"]
            same = pa.array([t == o.as_py() for t, o in zip(texts, olds)])
            out = out.set_column(names.index("n_chars"), "n_chars", pc.if_else(same, old, changed.cast(old.type)))
        return out.filter(pa.array(keep))

    return mark_repeats(documents, cut, kinds, doc_id, text, length)


def document_passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What removal of passages of 20 words that occur earlier leaves of every document."""
    return summarise_removal(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
