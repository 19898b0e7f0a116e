"""Encode and decode text with a SentencePiece BPE vocabulary.

Encoding starts from single characters and merges them as described in ``agenda``. No merge can span two characters
that are not adjacent in any piece, so texts are split into words at those boundaries, and each distinct word in a
batch is encoded once. Out-of-vocabulary characters fall back to byte pieces.
"""

import sys
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from gatetally.llm.agenda import NO_SYMBOL, BpeMerger
from gatetally.llm.ragged import build_list_array, offsets_to_list_indices

_SPACE = "▁"
_PAIR_BITS = 22
# Python escapes each invalid byte as one of these surrogates; SentencePiece decodes each as U+FFFD.
_INVALID_BYTES = dict.fromkeys(range(0xDC80, 0xDD00), 0xFFFD)


class PieceCodec:
    """Encoder and decoder for one model. The sentencepiece library handles model parsing and text normalisation."""

    def __init__(self, model_proto: bytes) -> None:
        self._model = model_proto
        self.library = processor = SentencePieceProcessor(model_proto=model_proto)
        pieces = [processor.id_to_piece(piece_id) for piece_id in range(len(processor))]
        self._byte_ids = {
            int(piece[1:-1], 16): piece_id
            for piece_id, piece in enumerate(pieces)
            if processor.is_byte(piece_id)
        }
        self._prepare_encoding(pieces)
        self._prepare_decoding(pieces)

    def __reduce__(self) -> tuple:
        return PieceCodec, (self._model,)

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Encode each text as a list of piece ids, without BOS or EOS ids."""
        normalized = [self.library.normalize(text) for text in texts]
        code_points = np.frombuffer("".join(normalized).encode("utf-32-le"), "<u4")
        text_offsets = np.cumsum([0, *map(len, normalized)])
        is_boundary = np.ones(len(code_points) + 1, bool)
        is_boundary[1:-1] = ~self._may_join.take(
            _hash_pairs(code_points[:-1], code_points[1:])
        )
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary).astype(np.int32)

        buffers = [
            None,
            pa.py_buffer(word_offsets * code_points.itemsize),
            pa.py_buffer(code_points),
        ]
        words = pa.Array.from_buffers(
            pa.binary(), len(word_offsets) - 1, buffers
        ).dictionary_encode()
        encoded = self._encode_words(words.dictionary).take(words.indices)
        ids = pa.ListArray.from_arrays(
            encoded.offsets.take(np.searchsorted(word_offsets, text_offsets)),
            encoded.values,
        )
        return ids if self._byte_ids else self._with_single_unknowns(ids)

    def decode(self, ids: pa.ListArray) -> list[str]:
        """Decode each list of ids to text, removing the leading space added during encoding."""
        flat_ids = ids.flatten().to_numpy()
        offsets = ids.offsets.to_numpy() - ids.offsets[0].as_py()
        surfaces = self._surfaces.take(flat_ids)
        # Split at control ids, because bytes on either side of one never form a single character.
        boundaries = np.union1d(
            offsets, np.flatnonzero(self._is_control[flat_ids])
        ).astype(np.int32)
        segments = list(
            map(
                _decode_utf8,
                pc.binary_join(
                    pa.ListArray.from_arrays(boundaries, surfaces), b""
                ).to_pylist(),
            )
        )
        texts = []
        for start, stop in pairwise(np.searchsorted(boundaries, offsets)):
            first_id = next(
                (
                    piece_id
                    for piece_id in flat_ids[boundaries[start] : boundaries[stop]]
                    if not self._is_control[piece_id]
                ),
                None,
            )
            text = "".join(segments[start:stop])
            texts.append(
                text[1:]
                if first_id is not None and self._has_added_space[first_id]
                else text
            )
        return texts

    def _prepare_encoding(self, pieces: list[str]) -> None:
        """Build the encoding tables. A symbol is a piece id, or vocabulary size + code point for an unknown character."""
        processor = self.library
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        piece_to_id = {
            piece: piece_id
            for piece_id, piece in enumerate(pieces)
            if not any(check(piece_id) for check in special_checks)
        }
        symbols = {
            character: len(pieces) + ord(character)
            for character in set("".join(piece_to_id))
        } | piece_to_id
        splits = (
            (piece[:index], piece[index:])
            for piece in piece_to_id
            for index in range(1, len(piece))
        )
        merges = {
            (symbols[a], symbols[b]): piece_to_id[a + b]
            for a, b in splits
            if a in symbols and b in symbols
        }
        self._merger = BpeMerger(
            merges, [processor.get_score(piece_id) for piece_id in range(len(pieces))]
        )

        self._symbol_of = np.arange(sys.maxunicode + 1, dtype=np.int32) + len(pieces)
        for character in (piece for piece in piece_to_id if len(piece) == 1):
            self._symbol_of[ord(character)] = piece_to_id[character]
        bigrams = np.array(
            [pair for piece in piece_to_id for pair in pairwise(map(ord, piece))],
            np.uint32,
        ).reshape(-1, 2)
        self._may_join = np.zeros(2**_PAIR_BITS, bool)
        self._may_join[_hash_pairs(*bigrams.T)] = True

    def _prepare_decoding(self, pieces: list[str]) -> None:
        processor = self.library
        surfaces = [piece.replace(_SPACE, " ").encode() for piece in pieces]
        self._is_control = np.array(
            [processor.is_control(piece_id) for piece_id in range(len(pieces))]
        )
        for piece_id in (
            processor.unk_id(),
            *np.flatnonzero(self._is_control).tolist(),
        ):
            surfaces[piece_id] = processor.decode([piece_id]).encode()
        for byte, piece_id in self._byte_ids.items():
            surfaces[piece_id] = bytes([byte])
        self._surfaces = pa.array(surfaces, pa.binary())
        adds_space = processor.normalize("a").startswith(_SPACE)
        self._has_added_space = [
            adds_space and piece.startswith(_SPACE) for piece in pieces
        ]

    def _encode_words(self, words: pa.BinaryArray) -> pa.ListArray:
        """Encode each UTF-32 word as a list of piece ids."""
        offsets = np.concatenate(
            [[0], np.cumsum(pc.binary_length(words).to_numpy() // 4)]
        )
        code_points = np.frombuffer(words.buffers()[2] or b"", "<u4")[: offsets[-1]]
        symbols = self._merger.merge(self._symbol_of[code_points], offsets)
        word_indices, symbols = (
            offsets_to_list_indices(offsets)[symbols != NO_SYMBOL],
            symbols[symbols != NO_SYMBOL],
        )

        vocab_size = len(self.library)
        fallback_bytes = [
            chr(symbol - vocab_size).encode()
            for symbol in symbols[symbols >= vocab_size].tolist()
        ]
        ids_per_symbol = np.ones(len(symbols), int)
        ids_per_symbol[symbols >= vocab_size] = list(map(len, fallback_bytes))
        ids = np.repeat(symbols, ids_per_symbol)
        ids[ids >= vocab_size] = [
            self._byte_ids.get(byte, self.library.unk_id())
            for byte in b"".join(fallback_bytes)
        ]
        return build_list_array(
            np.repeat(word_indices, ids_per_symbol), pa.array(ids), len(words)
        )

    def _with_single_unknowns(self, ids: pa.ListArray) -> pa.ListArray:
        """Collapse consecutive unknown ids into one, for models without byte fallback."""
        flat_ids = ids.values.to_numpy()
        text_indices = offsets_to_list_indices(ids.offsets.to_numpy())
        is_repeat = (np.diff(flat_ids, prepend=-1) == 0) & (
            np.diff(text_indices, prepend=-1) == 0
        )
        keep_mask = ~is_repeat | (flat_ids != self.library.unk_id())
        return build_list_array(
            text_indices[keep_mask], pa.array(flat_ids[keep_mask]), len(ids)
        )


def _hash_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash code point pairs to table slots. Collisions are harmless: they only make a word longer than necessary."""
    return (left << _PAIR_BITS // 2 ^ right) & (2**_PAIR_BITS - 1)


def _decode_utf8(content: bytes) -> str:
    try:
        return content.decode()
    except UnicodeDecodeError:
        return content.decode(errors="surrogateescape").translate(_INVALID_BYTES)
