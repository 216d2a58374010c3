"""Byte-pair encoding and decoding with a public vocabulary whose words carry an end mark.

A word starts as one part per byte.  Two arrays hold the parts and, for every boundary, the
rank of the merge that would remove it; the least rank is looked for again and again, its
boundary deleted, and the ranks on both sides refreshed.  Words are short and the arrays
contiguous, so the repeated scan beats any cleverer structure.  Words beyond
``LONGEST_SCAN`` bytes, for which scanning would take quadratic time, keep their boundaries
in a heap and end with the same parts.
"""

from __future__ import annotations

import heapq
import json
import re
import unicodedata
from array import array
from collections.abc import Iterator, Sequence
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

LONGEST_SCAN = 200
# Words kept with their ids by each worker; the store starts anew when it is full.
REMEMBERED_WORDS = 700_000
# Rows of one output batch.
BATCH_ROWS = 1000
ID_BITS = 24
ID_MASK = (1 << ID_BITS) - 1
NO_MERGE = 1 << 60
# Characters that Python splits at but the vocabulary's patterns treat as signs.
SEPARATORS = re.compile("[\x1c-\x1f]")
WHITE_SPACE = regex.compile(r"\p{White_Space}+")


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in vocabulary files."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class WordBpe:
    """Encoder and decoder for a vocabulary file in the JSON layout of the tokenizers library.

    Text is put in composed form (NFC) and lower case, character by character, and cut into
    words by the file's own pattern; the strings of special tokens are found before that.
    """

    def __init__(self, tokenizer_json: str) -> None:
        layout = json.loads(tokenizer_json)
        model = layout["model"]
        vocabulary: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in layout["added_tokens"]}
        self.tokens = [""] * (max([*vocabulary.values(), *self.special.values()]) + 1)
        for token, number in [*vocabulary.items(), *self.special.items()]:
            self.tokens[number] = token
        end = model["end_of_word_suffix"]
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        # For each left part: right part to the merge's rank, with the merged part's id below it.
        self.after: list[dict[int, int]] = [{} for _ in self.tokens]
        for rank, (a, b) in enumerate(pairs):
            self.after[vocabulary[a]][vocabulary[b]] = rank << ID_BITS | vocabulary[a + b]
        self.first = [vocabulary[c] for c in byte_characters()]
        self.last = [vocabulary[c + end] for c in byte_characters()]
        pattern = layout["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.words = regex.compile(pattern.replace(r"\s", r"\p{White_Space}")).findall
        self.specials = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.known: dict[str, bytes] = {}

    def merge(self, word: str) -> list[int]:
        """Token ids of one word."""
        data = word.encode("utf-8", "surrogatepass")
        parts = [self.first[b] for b in data[:-1]]
        parts.append(self.last[data[-1]])
        if len(parts) > LONGEST_SCAN:
            return self._merge_long(parts)
        after = self.after
        ranks = [after[a].get(b, NO_MERGE) for a, b in zip(parts, parts[1:])]
        while ranks and (least := min(ranks)) != NO_MERGE:
            i = ranks.index(least)
            parts[i] = least & ID_MASK
            del parts[i + 1], ranks[i]
            if i:
                ranks[i - 1] = after[parts[i - 1]].get(parts[i], NO_MERGE)
            if i < len(ranks):
                ranks[i] = after[parts[i]].get(parts[i + 1], NO_MERGE)
        return parts

    def _merge_long(self, parts: list[int]) -> list[int]:
        after, before = [*range(1, len(parts)), -1], [*range(-1, len(parts) - 1)]
        heap: list[tuple[int, int, int, int]] = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] >= 0 and (found := self.after[parts[i]].get(parts[after[i]])) is not None:
                heapq.heappush(heap, (found, i, parts[i], parts[after[i]]))

        for i in range(len(parts)):
            offer(i)
        while heap:
            found, i, a, b = heapq.heappop(heap)
            j = after[i]
            if parts[i] != a or j < 0 or parts[j] != b:
                continue
            parts[i], parts[j], after[i] = found & ID_MASK, -1, after[j]
            if after[i] >= 0:
                before[after[i]] = i
            offer(before[i])
            offer(i)
        return [p for p in parts if p >= 0]

    def _between_spaces(self, run: str) -> bytes:
        """Ids of a run of text without white space, which no word crosses."""
        if len(self.known) >= REMEMBERED_WORDS:
            self.known.clear()
        out = []
        for word in self.words(run):
            if (ids := self.known.get(word)) is None:
                ids = array("I", self.merge(word)).tobytes()
                if len(word) <= LONGEST_SCAN:
                    self.known[word] = ids
            out.append(ids)
        ids = b"".join(out)
        if len(run) <= LONGEST_SCAN:
            self.known[run] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Token ids of a text as little-endian unsigned 32-bit integers."""
        known, out = self.known.get, []
        for piece in self.specials.split(text) if self.specials else [text]:
            if piece in self.special:
                out.append(array("I", [self.special[piece]]).tobytes())
                continue
            if not piece.isascii():
                # A capital sigma has one lower-case form here, wherever it stands.
                piece = unicodedata.normalize("NFC", piece).replace("Σ", "σ")
            piece = piece.lower()
            runs = WHITE_SPACE.split(piece) if SEPARATORS.search(piece) else piece.split()
            out += [known(run) or self._between_spaces(run) for run in runs]
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        """Vocabulary entries of all ids, special tokens included, joined by spaces."""
        return " ".join(map(self.tokens.__getitem__, array("I", ids)))


@lru_cache(maxsize=2)
def _tokenizer(tokenizer_json: str) -> WordBpe:
    return WordBpe(tokenizer_json)


def encode_documents(
    docs: DataFrame, tokenizer_file: str, keep: Sequence[str] = ("doc_id",), decode: bool = False
) -> DataFrame:
    """The ``keep`` columns of ``docs`` and the whole ``text`` of each row as ``ids``.

    ``ids`` is binary, four little-endian bytes a token, ready to be appended to a training
    file; with ``decode``, ``decoded`` is the text that those ids give back.  Null and empty
    texts have no ids and decode to an empty text.  Every row is encoded on its own: nothing
    is shuffled, and a lost task is simply repeated.

    The vocabulary file is read on the driver and sent to the workers (a few MB).
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        sent = docs.sparkSession.sparkContext.broadcast(f.read())
    rows = docs.select(*keep, "text")
    added = "ids binary" + ", decoded string" * decode
    kept = [f"`{field.name}` {field.dataType.simpleString()}" for field in rows.schema.fields[:-1]]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _tokenizer(sent.value)
        for whole in batches:
            for start in range(0, whole.num_rows, BATCH_ROWS):
                batch = whole.slice(start, BATCH_ROWS)
                ids = [bpe.encode(t or "") for t in batch.column(len(keep)).to_pylist()]
                columns = [*batch.columns[:-1], pa.array(ids, pa.binary())]
                if decode:
                    columns.append(pa.array(map(bpe.decode, ids), pa.string()))
                yield pa.RecordBatch.from_arrays(columns, [*keep, "ids", *["decoded"] * decode])

    return rows.mapInArrow(encode, ", ".join([*kept, added]))
