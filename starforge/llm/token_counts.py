"""Exact token counts at every prefix of a text.

In byte-pair encoding, the encoding of a prefix that ends at a token border is the same prefix of the encoding.
So the last token of each prefix follows from the last tokens of shorter ones: it is the one token that ends there
and that merging leaves apart from the token before it. One pass over a word gives the count at each of its
prefixes, and a text's counts are sums over its words. Truncation and budget questions are then array lookups.
"""

from __future__ import annotations

import json
import unicodedata
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.llm.text import small_batches

END = "</w>"
#: The tokenizer's words, and the white space between them.
PIECES = regex.compile(r"\p{L}+|'(?:[stmd]|re|ve|ll)|\p{N}|[^\s\p{L}\p{N}]+|\s+")
SPACE = regex.compile(r"\s")
#: Entries in each cache of a Python worker.
CACHED = 500_000

#: Rank and parts of a symbol that no merge made.
SINGLE = (-1, "", "")

#: Rank of a pair that does not merge.
NEVER = float("inf")

SCHEMA = "doc_id long, n_bytes long, n_tokens long, prefix_tokens array<int>"


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in the vocabulary."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class Made(dict):
    """Values made on demand, and forgotten all at once when there are `CACHED` of them."""

    def __init__(self, make: Callable):
        super().__init__()
        self.make = make

    def __missing__(self, key):
        value = self.make(key)
        if len(self) >= CACHED:
            self.clear()
        self[key] = value
        return value


class Prefix(dict):
    """The beginning of words, with the beginnings that are one character longer.

    `last` and `count` are its last token and its tokens where the word goes on, `ending` its tokens where it ends.
    """

    __slots__ = ("last", "count", "ending")

    def __init__(self, last: str = "", count: int = 0, ending: int = 0):
        super().__init__()
        self.last, self.count, self.ending = last, count, ending


class PrefixCounts:
    """Token counts at each prefix of texts, by the merges of a vocabulary.

    `words` has the counts at the prefixes of each word, `runs` those within a run of text and at the space behind it,
    both as packed 32-bit integers. Runs are what lies between single spaces, which are always word borders.
    """

    def __init__(self, vocabulary: bytes):
        settings = json.loads(vocabulary)
        model = settings["model"]
        self.tokens = set(model["vocab"])
        self.ranks = {tuple(pair.split(" ") if isinstance(pair, str) else pair): i for i, pair in enumerate(model["merges"])}
        self.made = {a + b: (i, a, b) for (a, b), i in self.ranks.items()}
        bodies = {token.removesuffix(END) for token in self.tokens}
        self.forms = {body: (body in self.tokens, body + END if body + END in self.tokens else "") for body in bodies}
        #: Length of the longest token with the same last four characters.
        self.reach = {body[-4:]: len(body) for body in sorted(bodies, key=len)}
        self.symbols = byte_symbols()
        self.runs = Made(self.run_counts)
        self.words = Made(self.word_counts)
        self.apart = Made(self.stay_apart)
        self.beginning, self.beginnings = Prefix(), 0
        self.specials = regex.compile("|".join(regex.escape(t["content"]) for t in settings["added_tokens"]) or r"(?!)")

    def merged(self, text: str) -> list[str]:
        """Byte-pair encoding by repeated merging of the pair that ranks first."""
        parts = [*text.removesuffix(END)]
        if text.endswith(END):
            parts[-1] += END
        while len(parts) > 1:
            rank, i = min((self.ranks.get(pair, len(self.ranks)), i) for i, pair in enumerate(zip(parts, parts[1:])))
            if rank == len(self.ranks):
                break
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def stay_apart(self, pair: tuple[str, str]) -> bool:
        """Whether merging leaves two neighbours as they are.

        Undoes their merges from the last to the first. Each pair that met at the border on the way must not have
        merged before the next merge beside it; of equal merges, the left one comes first.
        """
        left, right = pair
        left_rank, _, left_end = self.made.get(left, SINGLE)
        right_rank, right_start, _ = self.made.get(right, SINGLE)
        before = NEVER
        while self.ranks.get((left, right), NEVER) >= before:
            if left_rank == right_rank == -1:
                return True
            if left_rank > right_rank:
                before, left = left_rank, left_end
                left_rank, _, left_end = self.made.get(left, SINGLE)
            else:
                before, right = right_rank + 0.5, right_start
                right_rank, right_start, _ = self.made.get(right, SINGLE)
        return False

    def word_counts(self, word: str) -> bytes:
        """Token count of each character prefix of a word; white space has none."""
        if SPACE.match(word):
            return bytes(4 * len(word))
        if word in ("'re", "'ve", "'ll"):  # cut after its first letter, that letter is a word of its own
            return array("i", [1, 2, len(self.merged(word + END))]).tobytes()
        raw = word.encode()
        text = word if word.isascii() and word.isprintable() else "".join([self.symbols[b] for b in raw])
        if self.beginnings >= CACHED:
            self.beginning, self.beginnings = Prefix(), 0
        prefix = self.beginning
        prefixes, counts = [prefix], array("i")
        for end, symbol in enumerate(text, 1):
            if symbol in prefix:
                prefix = prefix[symbol]
            else:
                prefix[symbol] = prefix = self.extended(text, end, prefixes)
                self.beginnings += 1
            prefixes.append(prefix)
            counts.append(prefix.ending)
        if len(raw) > len(word):
            counts = array("i", [n for i, n in enumerate(counts, 1) if i == len(text) or raw[i] & 0xC0 != 0x80])
        return counts.tobytes()

    def extended(self, text: str, end: int, prefixes: list[Prefix]) -> Prefix:
        """The prefix up to `end`, from all shorter ones."""
        forms, apart = self.forms, self.apart
        last, count, ending = "", 0, 0
        for start in range(max(0, end - self.reach.get(text[max(0, end - 4) : end], 3)), end):
            token = text[start:end]
            if token in forms:
                inner, final = forms[token]
                before = prefixes[start]
                if inner and not count and (not start or apart[before.last, token]):
                    last, count = token, before.count + 1
                if final and not ending and (not start or apart[before.last, final]):
                    ending = before.count + 1
                if count and ending:
                    break
        return Prefix(last, count, ending)

    def run_counts(self, run: str) -> bytes:
        if run.isascii() and run.isalpha():
            counts = self.words[run]
            return counts + counts[-4:]
        found, total = array("i"), 0
        for piece in PIECES.findall(run):
            found.extend([total + n for n in memoryview(self.words[piece]).cast("i")])
            total = found[-1]
        found.append(total)
        return found.tobytes()

    def ordinary(self, text: str) -> np.ndarray:
        """Counts at the prefixes of a normalised text without special tokens."""
        runs = text.split(" ")
        counts = np.frombuffer(b"".join(map(self.runs.__getitem__, runs)), np.int32)
        sizes = np.fromiter(map(len, runs), np.int64, len(runs)) + 1
        totals = counts[np.cumsum(sizes) - 1]
        return (counts + np.repeat(np.cumsum(totals, dtype=np.int32) - totals, sizes))[:-1]

    def text_counts(self, text: str) -> np.ndarray:
        """Token count at each prefix of the normalised text; a special token counts once its last character is there."""
        found, start, before = [], 0, 0
        for special in self.specials.finditer(text):
            for part, whole in ((text[start : special.start()], None), (special[0], 1)):
                counts = self.ordinary(normalised(part)) + before
                if whole:
                    counts[-1] = before + whole
                before = int(counts[-1]) if len(counts) else before
                found.append(counts)
            start = special.end()
        found.append(self.ordinary(normalised(text[start:])) + before)
        return np.concatenate(found) if len(found) > 1 else found[0]


def normalised(text: str) -> str:
    """Composed and lower-cased character by character: a capital sigma never becomes a final one."""
    return (text if text.isascii() else unicodedata.normalize("NFC", text).replace("Σ", "σ")).lower()


@lru_cache(maxsize=1)
def prefix_counts(vocabulary: bytes) -> PrefixCounts:
    return PrefixCounts(vocabulary)


def token_prefixes(docs: DataFrame, tokenizer: str, column: str = "text") -> DataFrame:
    """doc_id, n_bytes, n_tokens and prefix_tokens of each document.

    `tokenizer` is the path of a tokenizer file in JSON with byte-pair merges and word ends. `prefix_tokens[i]` is the
    token count of the first i + 1 characters of the normalised text (composed, lower-cased). A null text counts
    as empty and has no prefixes. Other columns of `docs` are ignored.
    """
    with open(tokenizer, "rb") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = prefix_counts(vocabulary.value)
        for batch in small_batches(batches):
            texts = [text or "" for text in batch.column("text").to_pylist()]
            prefixes = [counts.text_counts(text) for text in texts]
            ends = np.cumsum([0, *map(len, prefixes)])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([len(text.encode()) for text in texts], pa.int64()),
                    pa.array([int(p[-1]) if len(p) else 0 for p in prefixes], pa.int64()),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(prefixes))),
                ],
                ["doc_id", "n_bytes", "n_tokens", "prefix_tokens"],
            )

    return docs.select("doc_id", F.col(column).alias("text")).mapInArrow(count, SCHEMA)


def longest_prefix(budget: int, prefixes: Column | str = "prefix_tokens") -> Column:
    """Characters in the longest prefix of the normalised text that takes at most `budget` tokens."""
    prefixes = F.col(prefixes) if isinstance(prefixes, str) else prefixes
    from_end = F.array_position(F.reverse(F.transform(prefixes, lambda n: n <= budget)), True)
    return F.when(from_end > 0, F.array_size(prefixes) - from_end + 1).otherwise(0).cast("int")
