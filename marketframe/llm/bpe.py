"""Byte-pair merges as a deterministic automaton over tokens, and word splitting for two public tokenizer layouts.

The automaton reads tokens; it accepts exactly the token sequences that greedy
merging produces.  It starts with one state that allows every base symbol.
Each merge ``(u, v) -> uv`` of rank ``r`` then adds one gadget:

* the state after ``u`` becomes a copy of itself without the arc ``v``;
* an arc ``uv`` joins every state that allows ``u`` to the state ``v`` led to.

A copied state differs from its origin by one arc, so a state is fully told by
the merges that formed it, and the machine for 50,000 merges takes a few
megabytes.  Arcs are worked out on first use and kept in a transition table.
Since every prefix of an accepted sequence is accepted, each prefix of a word
has exactly one accepted tokenization, found left to right in one pass.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import ahocorasick
import regex

WORD_END = "Ā"  # stands after the last byte of a word where the vocabulary marks word ends
START = -1
_NEVER = 1 << 60

# A blank where cutting the text could split a run of white space differently.
_ODD_BLANK = re.compile(r"\s (?!\S)")
_CUT = regex.compile(r"(?<=\S) (?=\S)")
# str.split() counts these as white space, the vocabularies' word rules do not.
_SEPARATORS = re.compile("[\x1c-\x1f]")
_WHITE = regex.compile(r"\s+")


def byte_symbols() -> dict[str, int]:
    """The printable characters that stand for the 256 bytes in byte-level vocabularies."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class MergeAutomaton:
    """Tokenizes single words, given as text in which each character is one byte (Latin-1)."""

    def __init__(self, vocab: dict[str, int], merges: list, word_end: str | None = None):
        symbols = byte_symbols()

        def spell(token: str) -> str:
            end = bool(word_end) and token.endswith(word_end)
            body = token[: -len(word_end)] if end else token
            return "".join(chr(symbols[c]) for c in body) + (WORD_END if end else "")

        self.labels = {i: token for token, i in vocab.items()}
        self.marks_end = bool(word_end)
        self._table: dict[int, bool] = {}
        self._gadgets: dict[int, int] = {}  # u and v -> rank of the merge that removed arc v after u
        self._born: dict[int, int] = {}                 # token -> rank of the merge that made it; -1 for base symbols
        self._left: dict[int, int] = {}
        self._right: dict[int, int] = {}
        self._arc_parts: dict[int, list] = {}
        self._state_parts: dict[int, list] = {}
        made = set()
        for rank, merge in enumerate(merges):
            u, v = merge.split(" ") if isinstance(merge, str) else merge
            u_id, v_id, uv = vocab[u], vocab[v], vocab[u + v]
            if uv in made or not self._arc(u_id, v_id):
                continue  # no state still allows v after u, so this merge can never apply
            self._gadgets[u_id << 20 | v_id] = rank
            made.add(uv)
            self._born[uv], self._left[uv], self._right[uv] = rank, u_id, v_id
            self._arc_parts.pop(uv, None)
            self._state_parts.pop(uv, None)
        self._tokens = {spell(token): i for token, i in vocab.items()
                        if i in made or len(spell(token).rstrip(WORD_END)) == 1}
        self._reach: dict[str, int] = {}  # first three characters -> length of the longest token with them
        for token in self._tokens:
            if len(token) > 2:
                self._reach[token[:3]] = max(len(token), self._reach.get(token[:3], 0))
        self._words = ahocorasick.Automaton()
        for token, i in self._tokens.items():
            self._words.add_word(token, (i, len(token)))
        self._words.make_automaton()

    def _shared(self, token: int, side: dict[int, int], known: dict[int, list]) -> list[tuple[int, int]]:
        """The token and the parts whose history it shares, each with the rank at which sharing ended."""
        found = known.get(token)
        if found is None:
            until, part, found = _NEVER, token, []
            while part is not None:
                found.append((part, until))
                until, part = self._born.get(part, -1), side.get(part)
            known[token] = found
        return found

    def _arc(self, before: int, token: int) -> bool:
        """Whether the state after ``before`` has an arc ``token``.

        ``before`` shares the history of its right part until its own merge, and
        ``token`` that of its left part; any gadget within that shared time removed the arc.
        """
        gadgets = self._gadgets
        firsts = self._shared(token, self._left, self._arc_parts)
        for u, until in self._shared(before, self._right, self._state_parts):
            for v, also in firsts:
                rank = gadgets.get(u << 20 | v)
                if rank is not None and rank < until and rank <= also:
                    return False
        return True

    def prefixes(self, word: str) -> tuple[list[int], list[int], list[int]]:
        """For every prefix of the word: its last token, where that token starts, and its number of tokens.

        With marked word ends, prefix ``len(word) + 1`` is the finished word.
        """
        text = word + WORD_END if self.marks_end else word
        n = len(text) + 1
        last, back, count = [None] * n, [0] * n, [0] * n
        last[0] = START
        table = self._table
        for end, (token, length) in self._words.iter(text):
            end += 1
            if last[end] is not None:
                continue
            start = end - length
            before = last[start]
            if before is None:
                continue
            if before != START:
                key = before << 20 | token
                ok = table.get(key)
                if ok is None:
                    ok = table[key] = self._arc(before, token)
                if not ok:
                    continue
            last[end], back[end], count[end] = token, start, count[start] + 1
        return last, back, count

    def encode(self, word: str) -> list[int]:
        """Token ids of one word: the longest arc first, stepping back where the word cannot be finished.

        A prefix has one accepted tokenization only, so a position that led nowhere is never entered again.
        """
        text = word + WORD_END if self.marks_end else word
        size = len(text)
        tokens, table, reach = self._tokens, self._table, self._reach
        ids, starts, dead = [], [], None
        at, before, end = 0, START, min(size, reach.get(text[:3], 2))
        while at < size:
            while end > at:
                token = tokens.get(text[at:end])
                if token is not None and (dead is None or end not in dead):
                    if before == START:
                        break
                    key = before << 20 | token
                    ok = table.get(key)
                    if ok is None:
                        ok = table[key] = self._arc(before, token)
                    if ok:
                        break
                end -= 1
            if end > at:
                ids.append(token)
                starts.append(at)
                at, before = end, token
                end = at + reach.get(text[at: at + 3], 2)
                if end > size:
                    end = size
            else:
                dead = dead or set()
                dead.add(at)
                ids.pop()
                end = at - 1
                at = starts.pop()
                before = ids[-1] if ids else START
        return ids

    def trim(self, most: int = 1_000_000) -> None:
        """Forget worked-out arcs once there are more than ``most``; they are worked out again when needed."""
        if len(self._table) > most:
            self._table.clear()


class Tokenizer:
    """What both operators need of a tokenizer file: special strings, normalisation, word splitting and the automaton."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        self.automaton = MergeAutomaton(model["vocab"], model["merges"], model.get("end_of_word_suffix"))
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._special = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))) if self.special else None
        self.lower = bool(spec["normalizer"])
        self._pieces = regex.compile(_WORDS if self.lower else _PIECES)

    def parts(self, text: str) -> Iterator[tuple[bool, str]]:
        """The text as (is special, string) parts in order."""
        at = 0
        if self._special is not None and "<|" in text:
            for found in self._special.finditer(text):
                if found.start() > at:
                    yield False, text[at: found.start()]
                yield True, found.group()
                at = found.end()
        if at < len(text):
            yield False, text[at:] if at else text

    def units(self, text: str) -> list[str]:
        """The text cut at blanks where no piece spans, so that each unit can be split on its own.

        Where blanks count, every unit but the first stands for itself after one blank.
        """
        if self.lower:
            return text.split() if _SEPARATORS.search(text) is None else [u for u in _WHITE.split(text) if u]
        return text.split(" ") if _ODD_BLANK.search(text) is None else _CUT.split(text)

    def pieces(self, unit: str) -> list[str]:
        """Pre-split words of a unit, each as text in which one character is one byte."""
        found = self._pieces.findall(normalise(unit) if self.lower else unit)
        return [p if p.isascii() else p.encode("utf-8", "surrogatepass").decode("latin-1") for p in found]


# Word splitting of the two layouts: byte-level pieces keep their leading blank; lower-case words drop white space.
_PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def normalise(text: str) -> str:
    """Composed form (NFC), one blank for white space, lower case by single characters."""
    from unicodedata import is_normalized, normalize

    if not text.isascii():
        if not is_normalized("NFC", text):
            text = normalize("NFC", text)
        # lower() alone would turn a capital sigma at a word's end into the final form
        text = text.replace("Σ", "σ")
    return text.lower()


_loaded: dict[int, Tokenizer] = {}


def tokenizer_of(definition: str) -> Tokenizer:
    """The tokenizer of a definition, built once in each Python process."""
    key = hash(definition)
    if key not in _loaded:
        _loaded[key] = Tokenizer(definition)
    return _loaded[key]


class UnitCache(dict):
    """Results by unit of text, worked out on first use; emptied when it holds ``most`` units, so memory stays bounded."""

    def __init__(self, work, most: int = 500_000):
        super().__init__()
        self._work, self._most = work, most

    def __missing__(self, unit: str):
        out = self._work(unit)
        if len(unit) <= 64:
            if len(self) >= self._most:
                self.clear()
            self[unit] = out
        return out


def read_definition(path: str) -> str:
    """A tokenizer file's text; these files are a few megabytes and go to the tasks with the job."""
    with open(path, encoding="utf-8") as file:
        return file.read()
