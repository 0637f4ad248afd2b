"""Token ids of whole texts, with every distinct word tokenized once."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

# How the tokenizer parts lower-case text: clitics, words, single digits, and runs of other characters.
PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
# Latin words without dotted capital I, whose lower case depends on the library; all others go through the whole tokenizer.
LATIN = re.compile("[!-~\xa1-\u012f\u0131-\u024f]+")
# Special tokens, and separators at which only Python splits words.
UNUSUAL = re.compile("<\\||[\x1c-\x1f]")
# Ids are unsigned 32-bit numbers, little-endian.
ID_BYTES = 4
# Words that a Python worker remembers.
MAX_WORDS = 700_000
END = (0).to_bytes(ID_BYTES, "little")


class WordIds(dict):
    """Ids of a word as bytes, worked out when the word is first seen.

    A tokenizer that drops white space gives the same ids for a text as for
    its words one by one, and words repeat. Its parts are handed to the
    model directly, which skips most of the cost of a call per word.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer, self.model, self.parts = tokenizer, tokenizer.model, {}
        self.to_letters = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str

    def __missing__(self, word: str) -> bytes:
        if LATIN.fullmatch(word):
            parts = PARTS.findall(unicodedata.normalize("NFC", word).lower())
            ids = self[word] = b"".join([self.parts.get(p) or self._part(p) for p in parts])
        else:
            ids = self[word] = self._whole(word)
        return ids

    def _part(self, part: str) -> bytes:
        letters = part if part.isascii() else self.to_letters(part)[0][0]
        ids = self.parts[part] = b"".join([t.id.to_bytes(ID_BYTES, "little") for t in self.model.tokenize(letters)])
        return ids

    def _whole(self, text: str) -> bytes:
        return b"".join([i.to_bytes(ID_BYTES, "little") for i in self.tokenizer.encode(text, add_special_tokens=False).ids])

    def of(self, text: str) -> bytes:
        """Ids of a whole text."""
        if UNUSUAL.search(text):
            return self._whole(text)
        if len(self) > MAX_WORDS:
            self.clear()
            self.parts.clear()
        return b"".join(map(self.__getitem__, text.split()))


@cache
def word_ids(tokenizer_file: str) -> WordIds:
    """The words that this Python worker knows, kept from task to task."""
    return WordIds(Tokenizer.from_file(tokenizer_file))


def token_pieces(documents: DataFrame, tokenizer_file: str, max_tokens: int) -> DataFrame:
    """``doc_id, piece, start, length, ids``: every document's ids and an end id, cut where they exceed ``max_tokens``.

    The end id is 0. ``start`` counts the document's ids before the piece;
    ``ids`` holds little-endian unsigned 32-bit numbers. A null text counts as
    empty and gives the end id alone. Rows that repeat a doc_id, or have none,
    are documents of their own; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, size = word_ids(tokenizer_file), max_tokens * ID_BYTES
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = words.of(text.as_py() or "") + END
                rows += [(doc_id, n, at // ID_BYTES, ids[at:at + size]) for n, at in enumerate(range(0, len(ids), size))]
            columns = [list(c) for c in zip(*rows)] or [[]] * len(schema)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("ids", pa.binary())])
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    pieces = rows.mapInArrow(run, "doc_id long, piece int, start long, ids binary")
    return pieces.select("doc_id", "piece", "start", (F.octet_length("ids") / ID_BYTES).cast("long").alias("length"), "ids")
