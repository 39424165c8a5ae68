"""SentencePiece BPE encoding and decoding by a table of last tokens.

BPE splits every prefix of a text in one way only, so the prefix has a unique
last token.  An automaton lists the vocabulary pieces that end at each
position; a piece is the last token there exactly if BPE would leave it
standing next to the last token of the prefix before it.  That is decided for
the two tokens alone, by replaying the merges on both sides of their border
backwards.  The table is filled left to right, whatever the text's length,
and the ids are read off from its end.

Texts are cut where no merge can reach (before a space or a line break), and
each distinct stretch is encoded once per worker while its cache lasts.
"""

from __future__ import annotations

import functools
import hashlib
import os
import re
import string
import sys
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.llm.text import text_slices

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SPACE = "▁"  # how pieces write a space
CACHE_ENTRIES = 400_000
NEVER = 1 << 60


class PieceCodec:
    """Encodes and decodes like a SentencePiece BPE model with byte fallback and no text normalisation.

    Such a model puts one space before the text and merges runs of spaces
    last, from the left.
    """

    def __init__(self, model: bytes):
        vocab = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.end_id = vocab.eos_id()
        self.byte_ids = [vocab.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.text = {i: vocab.id_to_piece(i) for i in range(vocab.get_piece_size())
                     if not (vocab.is_control(i) or vocab.is_unknown(i) or vocab.is_byte(i) or vocab.is_unused(i))}
        self.bytes = {i: bytes([b]) for b, i in enumerate(self.byte_ids)}
        self.space_runs = {len(p): i for i, p in self.text.items() if not p.strip(SPACE)}
        self.space_id = self.space_runs[1]
        words = {i: p for i, p in self.text.items() if p.strip(SPACE) or p == SPACE}
        order = sorted(words, key=lambda i: (-vocab.get_score(i), i))
        ids = {p: i for i, p in words.items()}
        # Time of the merge that makes a piece; single characters are there from the start.
        self.born = {i: (t if len(words[i]) > 1 else -1) for t, i in enumerate(order)}
        self.joined, self.apart = {}, {}
        for i, p in words.items():
            for cut in range(1, len(p)):
                if (a := ids.get(p[:cut])) is not None and (b := ids.get(p[cut:])) is not None:
                    self.joined[a << 32 | b] = self.born[i]
        self.halves = {}
        self.sizes = {i: len(p) for i, p in words.items()}
        for i in order:
            if len(words[i]) > 1:
                self._split(i, [ids[c] for c in words[i]])
        self.automaton = ahocorasick.Automaton()
        for i, p in words.items():
            self.automaton.add_word(p, (i, len(p)))
        self.automaton.make_automaton()
        self.lines_apart = not any("\n" in p for p in words.values())
        # Marks that no piece joins to a letter before them: what stands before them is encoded by itself.
        beside = {b for p in words.values() for a, b in zip(p, p[1:]) if a.isalpha()}
        self.marks = "".join(c for c in string.punctuation if c not in beside)
        self.plain = {str(i): p.replace(SPACE, " ") for i, p in self.text.items()}
        self.encoded, self.decoded = _Cache(self._encode_stretch), _Cache(self._decode_stretch)

    def _split(self, piece: int, parts: list[int]) -> None:
        """Note the two halves that the last merge of ``piece`` joins."""
        while len(parts) > 2:
            _, at = min((self.joined.get(a << 32 | b, NEVER), k) for k, (a, b) in enumerate(zip(parts, parts[1:])))
            made = next(i for i in self._pieces_of(parts[at], parts[at + 1]))
            parts[at:at + 2] = [made]
        self.halves[piece] = tuple(parts)

    def _pieces_of(self, a: int, b: int) -> Iterator[int]:
        if not hasattr(self, "_ids"):
            self._ids = {p: i for i, p in self.text.items()}
        yield self._ids[self.text[a] + self.text[b]]

    def stays_apart(self, a: int, b: int) -> bool:
        """Whether BPE, given the text of both tokens, ends with exactly these two."""
        a_gone = b_gone = NEVER
        born, joined, halves = self.born, self.joined, self.halves
        while True:
            merge = joined.get(a << 32 | b, NEVER)
            # Equal merges go from left to right.
            if merge < a_gone and merge <= b_gone and merge != NEVER:
                return False
            if born[a] > born[b]:
                a_gone, a = born[a], halves[a][1]
            elif born[b] >= 0:
                b_gone, b = born[b], halves[b][0]
            else:
                return True

    def _last_tokens(self, text: str) -> list[int]:
        """Ids of ``text`` (spaces as the model writes them): fill the table of last tokens, then go backwards."""
        last: list = [None] * (len(text) + 1)
        last[0] = -1  # no token: the text's start or, later, a character without a piece
        apart = self.apart
        for end, (piece, size) in self.automaton.iter(text):
            end += 1
            if last[end] is not None:
                continue
            before = last[end - size]
            if before is None:
                if size > 1:
                    continue
                gap = end - 1
                while last[gap] is None:
                    last[gap] = before = -1
                    gap -= 1
            if before >= 0:
                fits = apart.get(before << 32 | piece)
                if fits is None:
                    if len(apart) >= 4 * CACHE_ENTRIES:
                        apart.clear()
                    fits = apart[before << 32 | piece] = self.stays_apart(before, piece)
                if not fits:
                    continue
            last[end] = piece
        ids, at = [], len(text)
        while at:
            piece = last[at]
            if piece is None or piece < 0:
                ids.extend(self.byte_ids[b] for b in reversed(text[at - 1].encode()))
                at -= 1
            else:
                ids.append(piece)
                at -= self.sizes[piece]
        return ids[::-1]

    def _encode_stretch(self, stretch: str) -> str:
        core = stretch.rstrip(self.marks)
        if core != stretch and core[-1:].isalpha():
            return f"{self.encoded[core]} {' '.join(map(str, self._last_tokens(stretch[len(core):])))}"
        text = stretch if stretch[:1] == "\n" and self.lines_apart else SPACE + stretch
        return " ".join(map(str, self._last_tokens(text)))

    def _decode_stretch(self, ids: str) -> str:
        try:
            return "".join(map(self.plain.__getitem__, ids.split()))
        except KeyError:  # some ids stand for single bytes
            pass
        data = b"".join(
            self.bytes[i] if i in self.bytes else self.text[i].replace(SPACE, " ").encode() for i in map(int, ids.split())
        )
        return data.decode(errors="replace")

    def _spaces_merged(self, match: re.Match) -> str:
        sizes: list[int] = []
        run = 0
        for _ in range(match[0].count(" ") + 1):
            if run and run + 1 not in self.space_runs:
                sizes.append(run)
                run = 0
            run += 1
            while sizes and sizes[-1] + run in self.space_runs:  # equal merges go from left to right
                run += sizes.pop()
        return " ".join(str(self.space_runs[n]) for n in [*sizes, run])

    def encode_stretches(self, text: str | None) -> list[str]:
        """The ids of ``text`` as decimal strings, one for each stretch that merges alone; no end id."""
        if not text:
            return []
        text = text.replace(SPACE, " ")
        stretches = (text.replace("\n", " \n") if self.lines_apart else text).split(" ")
        encoded = list(map(self.encoded.__getitem__, stretches))
        if "" in stretches:
            space = str(self.space_id)
            runs = re.sub(rf"(?<!\S){space}( {space})+(?!\S)", self._spaces_merged, " ".join(encoded))
            encoded = [runs]
        return encoded

    def encode(self, text: str | None) -> list[int]:
        """Ids of ``text`` followed by the end id."""
        return [*(int(i) for part in self.encode_stretches(text) for i in part.split()), self.end_id]

    def decode_stretches(self, stretches: list[str]) -> str:
        """The text of the ids, without the space that encoding put before it."""
        if len(stretches) == 1:
            text = self._decode_stretch(stretches[0])
        else:
            text = "".join(map(self.decoded.__getitem__, stretches))
        return text[1:] if text[:1] == " " else text


class _Cache(dict):
    """Keeps results for repeated stretches; emptied when full, so memory stays bounded."""

    def __init__(self, make):
        super().__init__()
        self.make = make

    def __missing__(self, key: str) -> str:
        value = self.make(key)
        if len(key) <= 64:
            if len(self) >= CACHE_ENTRIES:
                self.clear()
            self[key] = value
        return value


@functools.lru_cache(maxsize=2)
def codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


def _encode_texts(model: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = codec(model)
        end = str(pieces.end_id)
        for batch in text_slices(batches, "text"):
            ids, texts = [], []
            for text in batch.column(1).to_pylist():
                stretches = pieces.encode_stretches(text)
                ids.append(" ".join([*stretches, end]))
                texts.append(pieces.decode_stretches(stretches))
            sha = lambda values: pa.array([hashlib.sha256(v.encode()).hexdigest() for v in values])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([v.count(" ") + 1 for v in ids], pa.int64()), sha(ids), sha(texts)],
                ["id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return run


def encode_documents(docs: DataFrame, model_path: str | None = None, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Per document: its id, ``n_tokens``, ``ids_sha256`` and ``decoded_sha256``.

    Ids end with the model's end id.  The first digest is of the decimal ids
    joined by one space, the second of the text decoded from them, so two
    tokenisations can be compared without storing them.  A NULL or empty text
    has the end id alone and decodes to the empty text.  Whole texts of any
    length are encoded; other columns are ignored.  ``model_path`` defaults to
    ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.
    """
    model = read_model(model_path)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    schema = f"id {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    return texts.mapInArrow(_encode_texts(model), schema).withColumnRenamed("id", id_col)


def read_model(path: str | None = None) -> bytes:
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def document_tokens(spark, root: str) -> DataFrame:
    """Token counts and digests of every document."""
    return encode_documents(spark.read.parquet(f"{root}/documents.parquet"))
