"""SentencePiece BPE encoding in one pass over the text, and decoding.

Byte-pair encoding is usually computed by merging neighbours until nothing
merges. Here every prefix of the text gets one table entry instead: the last
token of that prefix's encoding. It is the unique vocabulary entry that ends at
the prefix and stays unmerged next to the last token of the shorter prefix
before it. An Aho-Corasick automaton proposes the entries ending at each
position, a memoised test on token pairs picks the right one, and walking the
table back from the end gives the ids. The work is linear in the text, however
long its words are.

No merge crosses a place that no vocabulary entry spans. Where the vocabulary
keeps words, punctuation and line breaks apart, the text is cut between them
and each distinct word is encoded once per worker.
"""

from __future__ import annotations

import re
from functools import lru_cache
from itertools import groupby

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
LETTERS = "A-Za-zÀ-ÖØ-öø-ɏ"
#: A Latin letter beside another kind of character, the space mark aside.
MIXED = re.compile(f"[{LETTERS}][^{LETTERS}{SPACE}]|[^{LETTERS}{SPACE}][{LETTERS}]")
#: Words, of up to 64 characters each, that a worker remembers before it starts afresh, and twice as many token pairs.
#: A bound on memory only: about 150 MB a worker.
REMEMBERED = 200_000


class PieceEncoder:
    """Encodes and decodes like the library does with the same model, without sampling."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        lib = self.library
        ids = range(lib.get_piece_size())
        self.bytes = {lib.id_to_piece(i): i for i in ids if lib.is_byte(i)}
        plain = [i for i in ids if not (lib.is_byte(i) or lib.is_control(i) or lib.is_unknown(i) or lib.is_unused(i))]
        self.text = {i: lib.id_to_piece(i) for i in plain}
        self.id = {text: i for i, text in self.text.items()}
        self.score = {text: lib.get_score(i) for i, text in self.text.items()}
        self.automaton = ahocorasick.Automaton()
        for text, i in self.id.items():
            self.automaton.add_word(text, (len(text), i))
        self.automaton.make_automaton()
        longer = [text for text in self.id if len(text) > 1]
        if any(SPACE in text[1:] and set(text) != {SPACE} for text in longer):
            cut = r"[\s\S]+"
        elif any("\n" in text or MIXED.search(text) for text in longer):
            cut = f"{SPACE}*[^{SPACE}]+|{SPACE}+"
        else:
            cut = f"\n|{SPACE}*[{LETTERS}]+|{SPACE}*[^{SPACE}\n{LETTERS}]+|{SPACE}+"
        self.words = re.compile(cut).findall
        self.width = lib.get_piece_size()
        self.pairs: dict[int, bool] = {}
        self.known: dict[str, bytes] = {}
        self.end = lib.eos_id()

    def merged(self, text: str) -> list[str]:
        """Plain merging of a short text: the best-scored neighbours first, the leftmost among equals."""
        parts = list(text)
        while True:
            best, at = None, -1
            for i in range(len(parts) - 1):
                score = self.score.get(parts[i] + parts[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if at < 0:
                return parts
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def fits(self, left: int, right: int) -> bool:
        """Whether two tokens stay as they are when their joined text is encoded; left is -1 at the start of a word."""
        parts = [self.text[right]] if left < 0 else [self.text[left], self.text[right]]
        if len(self.pairs) >= 2 * REMEMBERED:
            self.pairs.clear()
        found = self.pairs[left * self.width + right] = self.merged("".join(parts)) == parts
        return found

    def word(self, word: str) -> bytes:
        """Ids of one word as packed 32-bit integers; characters outside the vocabulary become their UTF-8 bytes."""
        if all(map(self.id.__contains__, word)):
            return np.array(self.table(word), np.int32).tobytes()
        ids: list[int] = []
        for known, run in groupby(word, self.id.__contains__):
            text = "".join(run)
            ids += self.table(text) if known else [self.bytes[f"<0x{b:02X}>"] for b in text.encode()]
        return np.array(ids, np.int32).tobytes()

    def table(self, word: str) -> list[int]:
        """Fills the table of last tokens, one per prefix, and reads the ids off it backwards."""
        pairs, last, sizes = self.pairs, [None] * (len(word) + 1), [0] * (len(word) + 1)
        last[0] = -1
        done = 0
        for end, (size, token) in self.automaton.iter(word):
            if end < done:
                continue
            before = last[end + 1 - size]
            if before is None:
                continue
            key = before * self.width + token
            if pairs[key] if key in pairs else self.fits(before, token):
                done = end + 1
                last[done], sizes[done] = token, size
        ids, end = [], len(word)
        while end:
            ids.append(last[end])
            end -= sizes[end]
        ids.reverse()
        return ids

    def encode(self, text: str | None) -> bytes:
        """Token ids of a text with the end id, as packed 32-bit integers."""
        known, out = self.known, []
        for word in self.words(self.library.normalize(text or "")):
            ids = known.get(word)
            if ids is None:
                if len(known) >= REMEMBERED:
                    known.clear()
                ids = self.word(word)
                if len(word) <= 64:
                    known[word] = ids
            out.append(ids)
        out.append(np.int32(self.end).tobytes())
        return b"".join(out)

    def decode(self, ids: np.ndarray) -> str:
        return self.library.decode(ids.tolist())


@lru_cache(maxsize=2)
def encoder(model: bytes) -> PieceEncoder:
    """One encoder per model and worker process, so its tables serve every batch."""
    return PieceEncoder(model)


def read_model(path: str) -> bytes:
    """The model file (well under a megabyte), to be sent along with the functions that use it."""
    with open(path, "rb") as file:
        return file.read()


def encode(text: Column, model: bytes) -> Column:
    """Token ids of a text column with the end id, as ``array<int>``; null and empty texts give the end id alone."""

    @F.arrow_udf("array<int>")
    def token_ids(texts: pa.Array) -> pa.Array:
        encoded = [encoder(model).encode(text) for text in texts.to_pylist()]
        offsets = np.cumsum([0, *map(len, encoded)], dtype=np.int64) // 4
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(encoded), np.int32)))

    return token_ids(text)


def decode(ids: Column, model: bytes) -> Column:
    """The text of a column of token ids; null stays null."""

    @F.arrow_udf("string")
    def texts(tokens: pa.Array) -> pa.Array:
        values = tokens.flatten().to_numpy(zero_copy_only=False)
        ends = np.cumsum(tokens.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
        parts = np.split(values, ends[:-1]) if len(ends) else []
        return pa.array([encoder(model).decode(x) if known else None for x, known in zip(parts, tokens.is_valid().to_pylist())], pa.string())

    return texts(ids)


def encode_documents(documents: DataFrame, model_path: str, text: str = "text") -> DataFrame:
    """The documents with their token ids in ``token_ids`` and the text these decode to in ``decoded``.

    Columns of those names in the input are replaced; every row stays, repeated ones too.
    """
    model = read_model(model_path)
    tokens = documents.withColumn("token_ids", encode(F.col(text), model))
    return tokens.withColumn("decoded", decode(F.col("token_ids"), model))
