"""SentencePiece encoding and decoding using vectorised BPE merges.

The sentencepiece library is only used to load the model. Token ids are computed here in batches and
match the library's output. No shuffle is required.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from starmart.llm import documents
from starmart.llm.arrays import (
    flatten_strings,
    list_offsets,
    build_list_array,
    lengths_to_offsets,
    build_string_array,
)
from starmart.llm.merges import MergeRules
from starmart.llm.tasks import make_batch_udf
from starmart.llm.word_cache import WordCache

_SPACE_MARK = "▁"
# Detects unsupported models: those that normalise text, strip spaces or don't use BPE.
_PROBE_TEXT = "  Ｗide ﬁgures,\tunsurprisingly  12 ½ \U0001f9ec antidisestablishment "
_ROUND_TRIP_SCHEMA = "struct<ids: array<int>, decoded: string>"
_ESCAPED_BYTES = dict.fromkeys(range(0xDC80, 0xDD00), "�")


def encode(
    docs: DataFrame, model_path: str, add_bos: bool = False, add_eos: bool = True
) -> DataFrame:
    """Add or replace an ``ids`` column with the token ids of each text, without truncation.

    Null or empty text encodes to only the requested BOS and EOS ids. Rows are encoded independently,
    so duplicate rows and other columns are preserved. Empty input produces empty output.
    """
    model = docs.sparkSession.sparkContext.broadcast(SentencePieceModel(model_path))
    encode_udf = make_batch_udf(
        docs.sparkSession,
        lambda texts: model.value.encode(texts, add_bos, add_eos),
        "array<int>",
    )
    return docs.withColumn("ids", encode_udf(documents.text()))


def decode(df: DataFrame, model_path: str) -> DataFrame:
    """Add or replace a ``decoded`` column with the text decoded from ``ids``.

    A null list decodes to an empty string. Null or out-of-range ids decode as the unknown piece.
    """
    model = df.sparkSession.sparkContext.broadcast(SentencePieceModel(model_path))
    decode_udf = make_batch_udf(
        df.sparkSession, lambda ids: model.value.decode(ids), "string"
    )
    return df.withColumn("decoded", decode_udf("ids"))


def round_trip(
    docs: DataFrame, model_path: str, add_bos: bool = False, add_eos: bool = True
) -> DataFrame:
    """Encode and decode in a single pass, adding the ``ids`` and ``decoded`` columns.

    Chaining ``encode`` and ``decode`` makes Spark encode every text twice if both columns are used.
    """
    model = docs.sparkSession.sparkContext.broadcast(SentencePieceModel(model_path))

    def encode_and_decode(texts: pa.Array) -> pa.StructArray:
        ids = model.value.encode(texts, add_bos, add_eos)
        return pa.StructArray.from_arrays(
            [ids, model.value.decode(ids)], ["ids", "decoded"]
        )

    result = make_batch_udf(docs.sparkSession, encode_and_decode, _ROUND_TRIP_SCHEMA)(
        documents.text()
    )
    return docs.withColumns({"ids": result["ids"], "decoded": result["decoded"]})


class SentencePieceModel:
    """A BPE model with byte fallback and no normalisation other than adding a leading space."""

    def __init__(self, path: str):
        processor = SentencePieceProcessor(model_file=path)
        piece_ids = list(range(processor.get_piece_size()))
        pieces = [
            piece.replace(_SPACE_MARK, " ")
            for piece in processor.id_to_piece(piece_ids)
        ]
        self._start = processor.bos_id()
        self._end = processor.eos_id()
        self._unknown = processor.unk_id()
        self._byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        self._is_control = np.array(processor.is_control(piece_ids))
        is_text = ~self._is_control
        is_text[[self._unknown, *self._byte_ids]] = False

        vocab = {
            pieces[piece_id]: piece_id for piece_id in np.flatnonzero(is_text).tolist()
        }
        self._merges = MergeRules(
            vocab, {piece: processor.get_score(vocab[piece]) for piece in vocab}
        )
        self._character_ids = _build_character_table(vocab)
        self._cache = WordCache(self._encode_words, _build_split_table(vocab))

        surfaces = [
            piece.encode() if is_plain else b""
            for piece, is_plain in zip(pieces, is_text)
        ]
        initial_surfaces = [surface.removeprefix(b" ") for surface in surfaces]
        surfaces[self._unknown] = initial_surfaces[self._unknown] = processor.decode(
            [self._unknown]
        ).encode()
        for byte, piece_id in enumerate(self._byte_ids):
            surfaces[piece_id] = initial_surfaces[piece_id] = bytes([byte])
        # A piece's bytes are at index id; its start-of-text form is at id + vocabulary size.
        self._surfaces = pa.array(surfaces + initial_surfaces, pa.binary())

        if self.encode(pa.array([_PROBE_TEXT]))[0].as_py() != processor.encode(
            _PROBE_TEXT
        ):
            raise ValueError(
                f"{path} is not a byte-fallback BPE model without normalisation"
            )

    def encode(
        self, texts: pa.Array, add_bos: bool = False, add_eos: bool = False
    ) -> pa.ListArray:
        """Encode texts as token ids, splitting words wherever no piece spans two adjacent bytes."""
        texts = pc.replace_substring(texts.cast(pa.string()), _SPACE_MARK, " ")
        prefixed = pc.if_else(
            pc.equal(texts, ""), "", pc.binary_join_element_wise("", texts, " ")
        )
        ids = self._cache.encode(prefixed)

        values = ids.flatten().to_numpy()
        offsets = list_offsets(ids)
        shifts = np.arange(len(offsets))
        if add_bos:
            values = np.insert(values, offsets[:-1], self._start)
            offsets = offsets + shifts
        if add_eos:
            values = np.insert(values, offsets[1:], self._end)
            offsets = offsets + shifts
        return build_list_array(values, offsets)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Map characters to symbols, with byte fallback for unknown ones, then apply BPE merges."""
        data, offsets = flatten_strings(words)
        is_lead_byte = data & 0xC0 != 0x80
        code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        symbols = self._character_ids.take(code_points, mode="clip")[
            np.cumsum(is_lead_byte) - 1
        ]
        needs_fallback = symbols < 0
        symbols[needs_fallback] = self._byte_ids[data[needs_fallback]]
        keep_mask = is_lead_byte | needs_fallback
        symbols, offsets = self._merges.apply(
            symbols[keep_mask], lengths_to_offsets(keep_mask)[offsets]
        )
        return build_list_array(symbols.astype(np.int32), offsets)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode id lists, dropping control ids and replacing each invalid UTF-8 byte with U+FFFD."""
        vocab_size = len(self._is_control)
        values = ids.flatten().fill_null(-1).to_numpy()
        offsets = list_offsets(ids)
        values = np.where((values >= 0) & (values < vocab_size), values, self._unknown)
        is_control = self._is_control[values]
        # A control id ends a character, so a continuation byte after it is invalid. Map that byte
        # to 0xFF so it stays invalid once control ids are dropped.
        next_pos = np.flatnonzero(is_control[:-1]) + 1
        values[next_pos[np.isin(values[next_pos], self._byte_ids[0x80:0xC0])]] = (
            self._byte_ids[0xFF]
        )
        values = values[~is_control]
        offsets = offsets - np.searchsorted(np.flatnonzero(is_control), offsets)

        values[offsets[:-1][np.diff(offsets) > 0]] += vocab_size
        data, piece_offsets = flatten_strings(self._surfaces.take(values))
        raw = build_string_array(data, piece_offsets[offsets], pa.binary())
        try:
            return raw.cast(pa.string())
        except pa.ArrowInvalid:
            texts = (text.decode(errors="surrogateescape") for text in raw.to_pylist())
            return pa.array(
                [text.translate(_ESCAPED_BYTES) for text in texts], pa.string()
            )


def _build_character_table(vocab: dict[str, int]) -> np.ndarray:
    """Build a lookup table from code point to piece id, with -1 for unknown characters.

    The last entry is a sentinel for all higher code points.
    """
    char_ids = {
        ord(piece): piece_id for piece, piece_id in vocab.items() if len(piece) == 1
    }
    table = np.full(max(char_ids) + 2, -1, np.int32)
    table[list(char_ids)] = list(char_ids.values())
    return table


def _build_split_table(vocab: dict[str, int]) -> np.ndarray:
    """Build a lookup table of the byte pairs that mark a word boundary.

    A pair is a boundary if its second byte starts a character and no piece contains the pair.
    """
    is_boundary = np.ones((256, 256), bool)
    is_boundary[:, 0x80:0xC0] = False
    for first, second in {
        pair for piece in map(str.encode, vocab) for pair in zip(piece, piece[1:])
    }:
        is_boundary[first, second] = False
    return is_boundary
