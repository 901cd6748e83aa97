"""SentencePiece encoding that knows where each piece comes from, and decoding.

A text is first normalised as the model prescribes: at each place the longest
entry of the model's compiled character map is replaced, white space is
treated, and every byte of the result remembers where the source bytes that it
came from end.  A processor without a normaliser encodes the result; long texts
go to it in runs that are cut at word marks, which no piece goes across.  Adding up the pieces' lengths then gives each
piece's place in the normalised text, and the alignment gives its bytes in the
original.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StringType, StructField, StructType
from sentencepiece import sentencepiece_model_pb2

from transitflow.llm.words import chunks

MARK = "▁"
#: Characters that are encoded together, and bytes of rows that a task returns together.
RUN_CHARS = 1 << 16
PORTION_BYTES = 1 << 21


class CharacterMap:
    """The compiled character map: a double-array trie over source strings, and their replacements."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little") if compiled else 0
        self.units = np.frombuffer(compiled[4:4 + size], dtype="<u4").tolist()
        self.replacements = compiled[4 + size:]

    def longest(self, text: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest entry that ``text`` has at a place."""
        if not self.units:
            return None
        found, node = None, self._children(0, self.units[0])
        for i in range(at, len(text)):
            node ^= text[i]
            unit = self.units[node]
            if unit & 0x800000FF != text[i]:
                break
            node = self._children(node, unit)
            if unit >> 8 & 1:  # an entry ends here; its value is where its replacement starts
                found = i + 1 - at, self.units[node] & 0x7FFFFFFF
        if not found:
            return None
        return found[0], self.replacements[found[1]:self.replacements.index(b"\0", found[1])]

    @staticmethod
    def _children(node: int, unit: int) -> int:
        return node ^ (unit >> 10 << ((unit & 0x200) >> 6))


class Normaliser:
    """Applies a model's normalisation rules and keeps the alignment."""

    def __init__(self, compiled: bytes, dummy_prefix: bool, single_spaces: bool):
        self.map, self.dummy_prefix, self.single_spaces = CharacterMap(compiled), dummy_prefix, single_spaces

    def replace(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """The text with all entries of the map replaced, and for each byte where its source ends."""
        if not self.map.units:
            return text, np.arange(1, len(text) + 1)
        parts, ends, at = [], [], 0
        while at < len(text):
            step, new = self.map.longest(text, at) or (0, b"")
            if not step:  # one character stays as it is
                step = 1
                while at + step < len(text) and text[at + step] & 0xC0 == 0x80:
                    step += 1
                new = text[at:at + step]
            parts.append(new)
            ends += [at + step] * len(new)
            at += step
        return b"".join(parts), np.array(ends, dtype=np.int64)

    def normalise(self, text: bytes) -> tuple[str, np.ndarray]:
        """The normalised text, and for each of its bytes where in ``text`` its source ends."""
        new, ends = self.replace(text)
        if self.single_spaces:
            space = np.frombuffer(new, dtype=np.uint8) == 0x20
            keep = ~(space & np.append(True, space[:-1])) if len(new) else space
            while keep.any() and space[last := np.flatnonzero(keep)[-1]]:
                keep[last] = False
            new, ends = np.frombuffer(new, dtype=np.uint8)[keep].tobytes(), ends[keep]
        if not new:
            return "", ends
        repeats = np.where(np.frombuffer(new, dtype=np.uint8) == 0x20, len(MARK.encode()), 1)
        ends = np.repeat(ends, repeats)
        marked = new.decode(errors="replace").replace(" ", MARK)
        if self.dummy_prefix:
            return MARK + marked, np.concatenate([np.zeros(len(MARK.encode()), dtype=np.int64), ends])
        return marked, ends


class Encoder:
    """Encodes texts with a serialized model that has no normaliser, after applying the normaliser's rules."""

    def __init__(self, plain_model: bytes, normaliser: tuple[bytes, bool, bool]):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=plain_model)
        self.normaliser = Normaliser(*normaliser)
        numbers = range(self.processor.get_piece_size())
        pieces = [self.processor.id_to_piece(i) for i in numbers]
        self.cut_at_marks = not any(MARK in piece.lstrip(MARK) for piece in pieces)
        self.lengths = np.array([1 if self.processor.is_byte(i) else len(pieces[i].encode()) for i in numbers])

    def _runs(self, normal: str) -> list[str]:
        """The text in runs of about ``RUN_CHARS``, each from a word mark to the next run's."""
        runs, begin = [], 0
        while self.cut_at_marks and len(normal) - begin > RUN_CHARS:
            end = normal.find(MARK, begin + RUN_CHARS)
            while end > 0 and normal[end - 1] == MARK:  # a run of marks may be one piece
                end = normal.find(MARK, end + 1)
            if end < 0:
                break
            runs.append(normal[begin:end])
            begin = end
        return [*runs, normal[begin:]]

    def encode(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """The ids of a text's pieces, and where in the text each one's bytes end."""
        normal, ends = self.normaliser.normalise(text)
        ids = [np.array(run, dtype="<u4") for run in self.processor.encode(self._runs(normal), num_threads=1)]
        ids = np.concatenate(ids) if len(ids) > 1 else ids[0]
        lengths = self.lengths[ids]
        unknown = self.processor.unk_id()
        if (ids == unknown).any():  # such a piece stands for whatever text it covers
            pieces = [piece for run in self.processor.encode(self._runs(normal), out_type=str, num_threads=1) for piece in run]
            for i in np.flatnonzero(ids == unknown):
                lengths[i] = len(pieces[i].encode())
        return ids, ends[np.cumsum(lengths) - 1].astype("<u4")


def _parts(model: bytes) -> tuple[bytes, tuple[bytes, bool, bool]]:
    """The model without its normaliser, and the normaliser's rules."""
    proto = sentencepiece_model_pb2.ModelProto()
    proto.ParseFromString(model)
    spec = proto.normalizer_spec
    rules = spec.precompiled_charsmap, spec.add_dummy_prefix, spec.remove_extra_whitespaces
    spec.precompiled_charsmap, spec.add_dummy_prefix, spec.remove_extra_whitespaces = b"", False, False
    return proto.SerializeToString(), rules


def _extended(documents: DataFrame, fields: list[StructField]) -> tuple[DataFrame, StructType]:
    """``documents`` without columns of the new fields' names, and its schema with the fields."""
    rest = documents.drop(*[field.name for field in fields])
    return rest, StructType([*rest.schema.fields, *fields])


def _portions(batches: Iterable[pa.RecordBatch], column: str) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Small runs of rows with the values of one column, so that results never pile up."""
    for batch in batches:
        values = batch.column(column).cast(pa.binary()).to_pylist()
        for part in chunks(values, PORTION_BYTES):
            yield batch.slice(part.start, part.stop - part.start), [value or b"" for value in values[part]]


def encode_pieces(documents: DataFrame, model_file: str, ends: bool = True) -> DataFrame:
    """All columns of ``documents`` with ``piece_ids`` and ``piece_ends`` of their ``text``.

    Both are packed little-endian unsigned 32-bit integers.  A piece's source
    bytes go from the end of the piece before it to its own end; of several
    pieces made from one source character, the first has its bytes.  With
    ``ends``, the begin and end ids are put around the pieces.  Null and empty
    texts have no pieces but those two.  Columns of these names are replaced.
    """
    with open(model_file, "rb") as file:
        shared = documents.sparkSession.sparkContext.broadcast(_parts(file.read()))

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(*shared.value)
        first, last = ([i] if ends else [] for i in (encoder.processor.bos_id(), encoder.processor.eos_id()))
        for rows, texts in _portions(batches, "text"):
            ids, stops = [], []
            for text in texts:
                pieces, places = encoder.encode(text)
                ids.append(np.concatenate([first, pieces, last]).astype("<u4").tobytes())
                stops.append(np.concatenate([[0] * len(first), places, [len(text)] * len(last)]).astype("<u4").tobytes())
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(ids, pa.binary()), pa.array(stops, pa.binary())],
                                             [*rows.schema.names, "piece_ids", "piece_ends"])

    rest, schema = _extended(documents, [StructField("piece_ids", BinaryType()), StructField("piece_ends", BinaryType())])
    return rest.mapInArrow(encode, schema)


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """All columns of ``encoded`` with the ``decoded`` text of their ``piece_ids``; null ids give an empty text."""
    with open(model_file, "rb") as file:
        shared = encoded.sparkSession.sparkContext.broadcast(file.read())

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = sentencepiece.SentencePieceProcessor(model_proto=shared.value)
        for rows, ids in _portions(batches, "piece_ids"):
            texts = [processor.decode(np.frombuffer(row, dtype="<u4").tolist()) if row else "" for row in ids]
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(texts, pa.string())], [*rows.schema.names, "decoded"])

    rest, schema = _extended(encoded, [StructField("decoded", StringType())])
    return rest.mapInArrow(decode, schema)
