"""Pack tokenised documents into training sequences of a fixed length.

Bounded-space online best-fit: every task keeps a fixed number of open
sequences, indexed by a bitset over their free space. A piece goes to the open
sequence that it fills best; when none has room and no more may be opened, the
fullest one closes. Placement is final when a piece arrives, so packing runs in
the scan itself: no shuffle, and memory that does not grow with the input.
"""

from __future__ import annotations

import json
import unicodedata
from array import array
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.models import BPE

ID_BYTES = 4
LAST_LATIN = "\u024f"
CLOSING = b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
# Byte-level BPE writes a byte without a printable Latin-1 character as one from U+0100 on.
UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
BYTE_SYMBOLS = {byte: 0x100 + n for n, byte in enumerate(UNPRINTABLE)}
CACHED_WORDS = 1_000_000
ROWS_PER_BATCH = 4_000


class OpenSequences:
    """The open sequences of one task and the rule that places a piece."""

    def __init__(self, capacity: int, limit: int):
        self.capacity, self.limit = capacity, limit
        self.levels = 0  # bit f is set while an open sequence has f tokens free
        self.by_free: dict[int, list[int]] = defaultdict(list)
        self.n_open = self.n_started = 0

    def _take(self, free: int) -> int:
        sequences = self.by_free[free]
        sequence = sequences.pop()
        if not sequences:
            self.levels ^= 1 << free
        self.n_open -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """The sequence and offset for a piece of 1 to `capacity` tokens."""
        fitting = self.levels >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(free)
        else:
            if self.n_open == self.limit:
                self._take((self.levels & -self.levels).bit_length() - 1)
            free, sequence = self.capacity, self.n_started
            self.n_started += 1
        if free > length:
            self.by_free[free - length].append(sequence)
            self.levels |= 1 << (free - length)
            self.n_open += 1
        return sequence, self.capacity - free


class WordIds(dict):
    """Token ids of white-space separated words, as little-endian unsigned 32-bit bytes.

    Words repeat far more often than texts do, so each is encoded once and looked
    up afterwards. Words of Latin letters with closing punctuation,
    nearly all there are, are looked up without case and punctuation; `splits_plain_words`
    tells whether the tokenizer would cut them the same way.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer, self.model = tokenizer, tokenizer.model
        self.plain = splits_plain_words(tokenizer)

    def __missing__(self, word: bytes) -> bytes:
        encoded = self._encode(word)
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = encoded
        return encoded

    def _encode(self, word: bytes) -> bytes:
        letters = word.rstrip(CLOSING)
        if self.plain and letters:
            if letters.isalpha():  # of bytes: ASCII letters only
                lower = letters.lower()
            else:
                text = unicodedata.normalize("NFC", letters.decode()).lower()
                lower = text.encode() if text.isalpha() and max(text) <= LAST_LATIN else None
            if lower and lower != word:
                return self[lower] + self[word[len(letters):]] if len(letters) < len(word) else self[lower]
            if lower:
                symbols = lower.decode("latin-1")
                tokens = self.model.tokenize(symbols if symbols.isascii() else symbols.translate(BYTE_SYMBOLS))
                return array("I", [token.id for token in tokens]).tobytes()
        return array("I", self.tokenizer.encode(word.decode(), add_special_tokens=False).ids).tobytes()

    def of_text(self, text: bytes) -> bytes:
        return b"".join(map(self.__getitem__, text.split()))


def splits_plain_words(tokenizer: Tokenizer) -> bool:
    """Whether plain words become lower-case letters and closing punctuation, as byte symbols."""
    probes = {"Straßen,": ["straßen", ","], "ÉTÉ?!": ["été", "?!"], "word": ["word"]}
    return all(
        [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(tokenizer.normalizer.normalize_str(word))]
        == [piece.encode().decode("latin-1").translate(BYTE_SYMBOLS) for piece in pieces]
        for word, pieces in probes.items()
    )


@lru_cache(maxsize=1)
def word_ids(definition: str) -> WordIds:
    """The lookup of this Python worker, which outlives a task."""
    return WordIds(load_word_tokenizer(definition))


def load_word_tokenizer(definition: str) -> Tokenizer:
    """A BPE tokenizer whose tokens never span white space, without its own slow word cache."""
    tokenizer = Tokenizer.from_str(definition)
    model = json.loads(definition)["model"]
    merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
    tokenizer.model = BPE(
        vocab=model["vocab"], merges=merges, cache_capacity=0,
        end_of_word_suffix=model["end_of_word_suffix"],
    )
    return tokenizer


def pack_documents(
    documents: DataFrame, tokenizer_file: str, sequence_length: int = 2048,
    end_id: int = 0, open_sequences: int = 4096,
) -> DataFrame:
    """Tokenise `text` and place every document into sequences of `sequence_length` tokens.

    A document is its token ids followed by `end_id`; a longer one is cut into
    full pieces and a rest. Returns a row per piece: `doc_id`, `piece`, `start`,
    `length`, `ids` (binary, little-endian unsigned 32-bit), `sequence_id` and
    `offset` in the sequence. The tokenizer must drop white space between words,
    as word-level BPE files do.

    A null or empty text is the end token alone. Rows with a null or repeated
    `doc_id` are packed like any other; an empty table gives no rows; other
    columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    end = end_id.to_bytes(ID_BYTES, "little")
    piece_bytes = sequence_length * ID_BYTES

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(definition)
        bins = OpenSequences(sequence_length, open_sequences)
        first_id = TaskContext.get().partitionId() << 40
        for batch in batches:
            pieces = []
            for at in range(0, batch.num_rows, ROWS_PER_BATCH):
                part = batch.slice(at, ROWS_PER_BATCH)
                texts = part.column(1).cast(pa.binary()).to_pylist()
                for doc_id, text in zip(part.column(0).to_pylist(), texts):
                    ids = words.of_text(text or b"") + end
                    for piece, start in enumerate(range(0, len(ids), piece_bytes)):
                        cut = ids[start:start + piece_bytes]
                        pieces.append((doc_id, piece, start // ID_BYTES, len(cut) // ID_BYTES, cut))
                        if len(pieces) == ROWS_PER_BATCH:
                            yield placed(pieces, bins, first_id, batch.schema.field(0).type)
                            pieces = []
            if pieces:
                yield placed(pieces, bins, first_id, batch.schema.field(0).type)

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        pack,
        f"doc_id {id_type}, piece int, start long, length long, ids binary, "
        "sequence_id long, offset long",
    )


def placed(pieces: list[tuple], bins: OpenSequences, first_id: int, id_type: pa.DataType) -> pa.RecordBatch:
    """Place the pieces at hand, longest first, which leaves the short ones to fill gaps."""
    pieces.sort(key=lambda piece: -piece[3])
    places = [bins.place(piece[3]) for piece in pieces]
    doc_ids, numbers, starts, lengths, ids = zip(*pieces)
    return pa.RecordBatch.from_arrays(
        [
            pa.array(doc_ids, id_type), pa.array(numbers, pa.int32()), pa.array(starts, pa.int64()),
            pa.array(lengths, pa.int64()), pa.array(ids, pa.binary()),
            pa.array([first_id + sequence for sequence, _ in places], pa.int64()),
            pa.array([offset for _, offset in places], pa.int64()),
        ],
        names=["doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"],
    )
