"""The words of a batch of texts as arrays of 64-bit hashes, for use inside tasks."""

import unicodedata
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

# What a character counts as inside a word, or None if it separates words.
Alphabet = Callable[[str], str | None]

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


def non_blank(char: str) -> str | None:
    """Words are whatever lies between ASCII white space, with A to Z in lower case."""
    if char in " \t\n\v\f\r":
        return None
    return char.lower() if char.isascii() else char


def alphanumeric(char: str) -> str | None:
    """Words are runs of letters, marks and digits of any script, in lower case."""
    return char.lower()[0] if unicodedata.category(char)[0] in "LMN" else None


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers one to one."""
    values = (values ^ (values >> 30)) * _MIX_1
    values ^= values >> 27
    values *= _MIX_2
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where consecutive runs of these lengths start, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_run_ids(bounds: np.ndarray) -> np.ndarray:
    """For each element of consecutive runs, the number of its run."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indexes of several ranges, one range after the other."""
    bounds = lengths_to_offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def to_code_points(
    texts: Sequence[str | None], alphabet: Alphabet
) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one array of code points plus one, and the bounds of each text in it.

    Characters outside the alphabet are 0, and one more 0 ends each text. A null text is empty.
    """
    texts = [text or "" for text in texts]
    codes = np.frombuffer(" ".join([*texts, ""]).encode("utf-32-le"), np.uint32).astype(
        np.intp
    )
    seen = np.bincount(codes)
    table = np.zeros(len(seen), np.uint32)
    for code in np.flatnonzero(seen).tolist():
        if char := alphabet(chr(code)):
            table[code] = ord(char) + 1
    return table[codes], lengths_to_offsets([len(text) + 1 for text in texts])


class Runs(NamedTuple):
    """One run of values per text: those of text ``n`` are ``values[bounds[n]:bounds[n + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    def of(self, text: int) -> np.ndarray:
        """The values of one text."""
        return self.values[self.bounds[text] : self.bounds[text + 1]]

    def sizes(self) -> np.ndarray:
        """How many values each text has."""
        return np.diff(self.bounds)

    def where(self, keep: np.ndarray) -> "Runs":
        """The values for which ``keep`` is true."""
        return Runs(self.values[keep], lengths_to_offsets(keep)[self.bounds])

    def distinct(self) -> "Runs":
        """Each text's values once, in ascending order."""
        ordered = Runs(self.values.copy(), self.bounds)
        for text in range(len(self.bounds) - 1):
            ordered.of(text).sort()
        new = np.ones(len(self.values) + 1, bool)
        new[1:-1] = ordered.values[1:] != ordered.values[:-1]
        new[self.bounds] = True
        return ordered.where(new[:-1])


class Words(NamedTuple):
    """The hash of every word, and the characters of its text at which it starts and ends."""

    hashes: Runs
    starts: Runs
    ends: Runs

    def characters(self, text: int, first: int, end: int) -> tuple[int, int]:
        """The range of characters that a range of one text's words takes up."""
        return int(self.starts.of(text)[first]), int(self.ends.of(text)[end - 1])


def split_words(
    texts: Sequence[str | None], alphabet: Alphabet, stems: Sequence[int] = ()
) -> Words:
    """Cut whole texts into words.

    With ``stems``, the hash of a word is followed by those of its beginnings of these lengths, as
    far as they are shorter than the word. ``starts`` and ``ends`` still list each word once.
    """
    codes, text_bounds = to_code_points(texts, alphabet)
    inside = codes != 0
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    starts, ends = edges[0::2], edges[1::2]
    lengths = ends - starts
    bounds = np.searchsorted(starts, text_bounds)
    places = concat_ranges(np.zeros_like(starts), lengths).view(np.uint64)
    first = lengths_to_offsets(lengths)[:-1]
    running = np.zeros(len(places) + 1, np.uint64)
    np.cumsum(mix64(places << 32 | codes[inside]), out=running[1:])

    hashes = Runs(mix64(running[first + lengths] - running[first]), bounds)
    if stems:
        cut = np.minimum(np.array(stems), lengths[:, None])
        beginnings = mix64(
            running[first[:, None] + cut] - running[first, None] + GOLDEN_RATIO_64
        )
        wanted = np.column_stack([lengths > 0, cut < lengths[:, None]]).ravel()
        hashes = Runs(
            np.column_stack([hashes.values, beginnings]).ravel(),
            bounds * (len(stems) + 1),
        ).where(wanted)
    origins = np.repeat(text_bounds[:-1], np.diff(bounds))
    return Words(hashes, Runs(starts - origins, bounds), Runs(ends - origins, bounds))


def karp_rabin(hashes: np.ndarray, length: int) -> np.ndarray:
    """The polynomial hash of every window of ``length`` values, from one running sum."""
    if len(hashes) < length:
        return hashes[:0]
    inverse = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 2**64))
    running = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * np.cumprod(np.full(len(hashes), inverse)), out=running[1:])
    return (running[length:] - running[:-length]) * np.cumprod(
        np.full(len(hashes) - length + 1, GOLDEN_RATIO_64)
    )


def hash_ngrams(words: Runs, length: int, short_whole: bool = False) -> Runs:
    """The hash of every ``length`` consecutive words of each text, in order.

    A text with fewer words has none, or with ``short_whole`` one for all its words if it has any.
    """
    sizes = words.sizes()
    short = np.flatnonzero(short_whole & (sizes > 0) & (sizes < length))
    windows = np.zeros(len(words.values), np.uint64)
    windows[: max(len(windows) - length + 1, 0)] = karp_rabin(words.values, length)
    counts = np.maximum(sizes - length + 1, 0)
    for text in short.tolist():
        windows[words.bounds[text]], counts[text] = (
            karp_rabin(words.of(text), sizes[text])[0],
            1,
        )
    return Runs(
        mix64(windows[concat_ranges(words.bounds[:-1], counts)]),
        lengths_to_offsets(counts),
    )


def common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    """How many leading values two arrays share, in time proportional to that number."""
    limit, done = min(len(left), len(right)), 0
    while done < limit and left[done] == right[done]:
        end = min(2 * done + 64, limit)
        differs = left[done:end] != right[done:end]
        done = done + int(differs.argmax()) if differs.any() else end
    return done
