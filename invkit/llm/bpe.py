"""Byte-pair encoding by the files of the ``tokenizers`` library.

White space separates tokens in the vocabularies used here, so a text is
encoded chunk by chunk and frequent chunks are kept in a cache of fixed size.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Callable
from functools import lru_cache

import regex
from tokenizers import Tokenizer

#: Chunks, and words within them, that a worker remembers.
CACHED = 1 << 19
#: Longest chunk worth remembering: longer ones, such as sentences without spaces or encoded data, rarely come again.
REMEMBERED = 64
#: Normalisers that do nothing to a chunk of Latin-1 characters but lower-case it.
_LOWERING = [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]
_LATIN = re.compile("[\x00-\xff]*")
#: Control characters that Python counts as white space and tokenizers do not.
_ODD_SPACES = re.compile("[\x1c-\x1f]")


class Remembered(dict):
    """The results of a function by its argument, if short; forgets all of them when there are ``CACHED``."""

    def __init__(self, function: Callable[[str], object]):
        super().__init__()
        self.function = function

    def __missing__(self, argument: str):
        if len(argument) > REMEMBERED:
            return self.function(argument)
        if len(self) >= CACHED:
            self.clear()
        result = self[argument] = self.function(argument)
        return result


def chunks(text: str) -> list[str]:
    """The text cut at white space, or uncut where Python's idea of white space may differ."""
    return [text] if _ODD_SPACES.search(text) else text.split()


def count_after_merges(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """Symbols left after merging the adjacent pair of lowest rank again and again.

    Pairs wait in a heap, leftmost first among equals; the symbols form a
    linked list. An entry whose pair has changed meanwhile is skipped.
    """
    after = [*range(1, len(symbols)), -1]
    before = [*range(-1, len(symbols) - 1)]
    heap = [(rank, i) for i, pair in enumerate(zip(symbols, symbols[1:])) if (rank := ranks.get(pair)) is not None]
    heapq.heapify(heap)
    merges = 0
    while heap:
        rank, i = heapq.heappop(heap)
        j = after[i]
        if symbols[i] is None or j < 0 or ranks.get((symbols[i], symbols[j])) != rank:
            continue
        symbols[i] += symbols[j]
        symbols[j] = None
        merges += 1
        after[i] = k = after[j]
        if k >= 0:
            before[k] = i
            if (new := ranks.get((symbols[i], symbols[k]))) is not None:
                heapq.heappush(heap, (new, i))
        if (h := before[i]) >= 0 and (new := ranks.get((symbols[h], symbols[i]))) is not None:
            heapq.heappush(heap, (new, h))
    return len(symbols) - merges


def _byte_characters() -> list[str]:
    """The character that byte-level vocabularies use for each byte: itself if printable, else the next one from U+0100."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


def _splitter(definition: dict, tokenizer: Tokenizer) -> Callable[[str], list[str]]:
    """A function that cuts a chunk into the words that merging works on, in byte-level characters.

    The library normalises and splits. For Latin-1 chunks and definitions that
    lower-case and split by one pattern, the same is done here in a fraction of the time.
    """
    def by_library(chunk: str) -> list[str]:
        if tokenizer.normalizer:
            chunk = tokenizer.normalizer.normalize_str(chunk)
        return [word for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(chunk) if word]

    steps = (definition["pre_tokenizer"] or {}).get("pretokenizers", [])
    plain = ((definition["normalizer"] or {}).get("normalizers") == _LOWERING and [x["type"] for x in steps] == ["Split", "ByteLevel"]
             and steps[0]["behavior"] == "Removed" and steps[0]["invert"] and "Regex" in steps[0]["pattern"]
             and not steps[1]["add_prefix_space"] and not steps[1]["use_regex"])
    if not plain:
        return by_library
    source = steps[0]["pattern"]["Regex"]
    pattern, characters = regex.compile(source), _byte_characters()
    ascii_words = pattern.findall
    spelled_out = source.replace(r"\p{L}", "A-Za-z").replace(r"\p{N}", "0-9")
    if r"\p" not in re.sub(r"\[[^]]*]", "", source) + spelled_out:  # all classes stand in brackets and are known
        ascii_words = re.compile(spelled_out).findall

    def split(chunk: str) -> list[str]:
        if chunk.isascii() and chunk.isprintable():
            return ascii_words(chunk.lower())
        if not _LATIN.fullmatch(chunk) or _ODD_SPACES.search(chunk):
            return by_library(chunk)
        return [word if word.isascii() and word.isprintable() else "".join([characters[b] for b in word.encode()])
                for word in pattern.findall(chunk.lower())]

    return split


def _special(definition: dict) -> re.Pattern | None:
    """A pattern with one group for the special strings of a definition."""
    found = [re.escape(t["content"]) for t in definition["added_tokens"]]
    return re.compile("(" + "|".join(found) + ")") if found else None


@lru_cache(maxsize=2)
def token_counter(definition: str) -> Callable[[str], int]:
    """A function that counts the tokens of a chunk, given a tokenizer's JSON definition.

    Merging happens here and emits no ids. Special strings in the text count as
    one token, the library's default.
    """
    parsed, tokenizer = json.loads(definition), Tokenizer.from_str(definition)
    model = parsed["model"]
    if model["type"] != "BPE" or model.get("ignore_merges") or model.get("byte_fallback"):
        raise ValueError("a plain BPE vocabulary is needed")
    merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
    ranks = {pair: i for i, pair in enumerate(merges)}
    end = model.get("end_of_word_suffix") or ""
    words, special = _splitter(parsed, tokenizer), _special(parsed)

    @lru_cache(maxsize=CACHED)
    def of_word(word: str) -> int:
        return count_after_merges([*word[:-1], word[-1] + end], ranks)

    @lru_cache(maxsize=CACHED)
    def of_chunk(chunk: str) -> int:
        parts = special.split(chunk) if special else [chunk]
        return len(parts) // 2 + sum([of_word(word) for part in parts[::2] for word in words(part)])

    return of_chunk


@lru_cache(maxsize=2)
def token_ids(definition: str) -> Callable[[str], bytes]:
    """A function that gives the ids of a chunk as little-endian unsigned 32-bit integers."""
    parsed, tokenizer = json.loads(definition), Tokenizer.from_str(definition)
    words, special, merged = _splitter(parsed, tokenizer), _special(parsed), tokenizer.model.tokenize

    codes = [i.to_bytes(4, "little") for i in range(max(tokenizer.get_vocab().values()) + 1)]

    def of_word(word: str) -> bytes:
        return b"".join([codes[token.id] for token in merged(word)])

    ids_of_word = Remembered(of_word).__getitem__

    def of_chunk(chunk: str) -> bytes:
        if special and special.search(chunk):
            return b"".join([codes[i] for i in tokenizer.encode(chunk, add_special_tokens=False).ids])
        return b"".join(map(ids_of_word, words(chunk)))

    return Remembered(of_chunk).__getitem__
