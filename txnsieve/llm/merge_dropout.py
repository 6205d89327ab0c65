"""SentencePiece encoding with seeded merge dropout (Provilkov et al. 2020), and lossless decoding.

Encoding starts from single characters and works off an agenda of candidate merges, best score first and leftmost on a
tie. A candidate is skipped if a hash of the seed, the row's key, its position and the merged piece falls below the
dropout rate. There is no random state, so a row is segmented alike in any partition and in any retry.

A text falls into *runs* wherever no piece holds two neighbouring characters. Runs do not affect each other, so the
agendas of all short ones advance together, as the columns of a matrix; a long run has a heap.
"""

import heapq
import random
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnsieve.llm.arrays import (
    chunk_slices,
    flatten_bytes,
    mix64,
    lengths_to_offsets,
    null_to_empty,
    concat_ranges,
)
from txnsieve.llm.byte_bpe import tokenizer_file

DEFAULT_FILE = "piece_bpe_32k.model"
DROPOUT = 0.1
SPACE_MARK = "▁"
# The lengths of the runs that share a matrix.
RUN_WIDTHS = (1, 3, 5, 8, 12, 16, 64)
MATRIX_CELLS = 2**15
CHUNK_LENGTH = 2**19
# A candidate's priority is the rank of its piece's score, above its position.
POSITION_BITS = 32
NO_MERGE = 2**62
SLOTS_PER_PAIR = 8


class _PairTable:
    """A perfect hash from pairs of ids to a value, by row displacement: a pair's slot is ``shift[left] + right``."""

    def __init__(self, rows: dict[int, dict[int, int]], n_ids: int):
        n_shifts = SLOTS_PER_PAIR * sum(map(len, rows.values())) + 1
        self._shifts = np.zeros(n_ids, np.int64)
        self._owners, self._values = np.full((2, n_shifts + n_ids), -1, np.int32)
        draws, taken = random.Random(0), set()
        for left, row in sorted(rows.items(), key=lambda item: -len(item[1])):
            shift = 0
            while not taken.isdisjoint(slots := [shift + right for right in row]):
                shift = draws.randrange(n_shifts)
            taken.update(slots)
            self._shifts[left], self._owners[slots], self._values[slots] = (
                shift,
                left,
                list(row.values()),
            )

    def get(self, left: np.ndarray, right: np.ndarray, default: int) -> np.ndarray:
        """The value of each pair, or ``default``."""
        slots = self._shifts.take(left) + right
        return np.where(
            self._owners.take(slots) == left, self._values.take(slots), np.intp(default)
        )

    def get_one(self, left: int, right: int, default: int) -> int:
        """The value of a single pair, or ``default``."""
        slot = self._shifts.item(left) + right
        return self._values.item(slot) if self._owners.item(slot) == left else default


class PieceModel:
    """The tables of a BPE model with byte fallback that leaves its input unnormalized. They travel with the tasks."""

    def __init__(self, path: str | None = None):
        model = sentencepiece.SentencePieceProcessor(
            model_file=path or tokenizer_file(DEFAULT_FILE)
        )
        self.n_ids = len(model)
        self._byte_ids = np.array(
            model.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)]), np.int32
        )
        if (
            not all(model.is_byte(self._byte_ids.tolist()))
            or model.normalize(" ﬁ") != f"{SPACE_MARK * 2}ﬁ"
        ):
            raise ValueError(
                "expected a model with byte fallback, a dummy prefix and no other normalization"
            )

        kinds = (model.is_byte, model.is_control, model.is_unknown, model.is_unused)
        ordinary = (
            piece_id
            for piece_id in range(self.n_ids)
            if not any(is_kind(piece_id) for is_kind in kinds)
        )
        ids = {
            model.id_to_piece(piece_id).replace(SPACE_MARK, " "): piece_id
            for piece_id in ordinary
        }
        spellings = {piece_id: piece.encode() for piece, piece_id in ids.items()}
        spellings |= {
            piece_id: bytes([byte])
            for byte, piece_id in enumerate(self._byte_ids.tolist())
        }
        self._spellings = pa.array(
            [spellings.get(piece_id, b"") for piece_id in range(self.n_ids + 1)]
        )

        # The id n_ids stands for any character that is no piece; it is also the last entry of this table.
        characters = {
            ord(piece): piece_id for piece, piece_id in ids.items() if len(piece) == 1
        }
        self._character_ids = np.full(max(characters) + 2, self.n_ids)
        self._character_ids[list(characters)] = list(characters.values())

        # Pairs of pieces that merge, and pairs of characters that only lie side by side in a longer piece.
        pairs = {pair: self.n_ids for piece in ids for pair in pairwise(piece)}
        pairs |= {
            (piece[:at], piece[at:]): piece_id
            for piece, piece_id in ids.items()
            for at in range(1, len(piece))
        }
        rows = {}
        for (left, right), merged in pairs.items():
            if left in ids and right in ids:
                rows.setdefault(ids[left], {})[ids[right]] = merged
        self.pairs = _PairTable(rows, self.n_ids + 1)
        ranks = np.unique(
            -np.array(model.get_score(list(range(self.n_ids)))), return_inverse=True
        )[1]
        self.priorities = np.append(ranks << POSITION_BITS, NO_MERGE)
        self.piece_hashes = mix64(np.arange(self.n_ids)) | 1

    def encode(self, texts: pa.Array, keys: np.ndarray, dropout: float) -> pa.ListArray:
        """The ids of each text, with the merges skipped that its key selects."""
        prefixed = [f" {text}" if text else "" for text in texts.to_pylist()]
        offsets = lengths_to_offsets(np.array([len(text) for text in prefixed]))
        joined = "".join(prefixed)
        origins = mix64(keys).view(np.int64) - offsets[:-1]
        ids = [np.empty(0, np.int32)]
        n_ids = np.zeros(len(texts), np.int64)
        start = 0
        reach = CHUNK_LENGTH
        # However long a text is, only a stretch of whole runs is worked on at a time.
        while start < len(joined):
            edges = np.clip(offsets - start, 0, reach)
            symbols, offers, borders = self._runs(joined[start : start + reach], edges)
            if start + reach < len(joined):
                borders = borders[:-1]
            places = concat_ranges(origins + start + edges[:-1], np.diff(edges))
            _MergeState(self, symbols, offers, places, dropout).work_off(borders)
            n_done = int(borders[-1])
            found, n_pieces = self._with_bytes(
                symbols[:n_done], joined[start : start + n_done]
            )
            ids.append(found)
            n_ids += np.diff(lengths_to_offsets(n_pieces)[np.minimum(edges, n_done)])
            start = start + n_done
            reach = CHUNK_LENGTH if n_done else 2 * reach
        return pa.ListArray.from_arrays(lengths_to_offsets(n_ids), np.concatenate(ids))

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """The text of each list of ids."""
        ids = pc.fill_null(pc.list_flatten(id_lists), self.n_ids).to_numpy()
        data, offsets = flatten_bytes(
            self._spellings.take(
                np.where((ids < 0) | (ids > self.n_ids), self.n_ids, ids)
            )
        )
        borders = offsets[
            lengths_to_offsets(
                pc.fill_null(pc.list_value_length(id_lists), 0).to_numpy()
            )
        ]
        texts = (
            data[start:end].tobytes().decode(errors="replace")
            for start, end in pairwise(borders.tolist())
        )
        return pa.array([text.removeprefix(" ") for text in texts], pa.string())

    def _runs(
        self, text: str, edges: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each character's id, the piece that it forms with the next, and the borders of runs, ``edges`` among them."""
        symbols = self._character_ids.take(
            np.frombuffer(text.encode("utf-32-le"), "<u4"), mode="clip"
        )
        offers = self.pairs.get(symbols, np.roll(symbols, -1), -1)
        is_border = np.append(True, offers < 0)
        is_border[edges] = True
        offers[is_border[1:]] = self.n_ids
        return symbols, offers, np.flatnonzero(is_border)

    def _with_bytes(
        self, symbols: np.ndarray, text: str
    ) -> tuple[np.ndarray, np.ndarray]:
        """The merged symbols, with unknown characters spelt in bytes, and how many ids start at each character."""
        data = np.frombuffer(text.encode(), np.uint8)
        byte_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        unknown = np.flatnonzero(symbols == self.n_ids)
        n_pieces = (symbols >= 0).astype(np.int64)
        n_pieces[unknown] = byte_offsets[unknown + 1] - byte_offsets[unknown]
        ids = np.repeat(symbols.astype(np.int32), n_pieces)
        ids[ids == self.n_ids] = self._byte_ids[
            data[concat_ranges(byte_offsets[unknown], n_pieces[unknown])]
        ]
        return ids, n_pieces


class _MergeState:
    """Merges ``symbols`` in place: a merged piece stands at its first character, and -1 at its others.

    ``offers`` holds the piece that each symbol would form with the next, and ``places`` each one's keyed position.
    """

    def __init__(
        self,
        model: PieceModel,
        symbols: np.ndarray,
        offers: np.ndarray,
        places: np.ndarray,
        dropout: float,
    ):
        self._model = model
        self._symbols = symbols
        self._offers = offers
        self._places = places
        self._skip_below = round(dropout * 2**32)

    def work_off(self, borders: np.ndarray) -> None:
        """Apply or skip every candidate of the runs between ``borders``."""
        starts, lengths = borders[:-1], np.diff(borders)
        for narrower, width in pairwise(RUN_WIDTHS):
            fitting = np.flatnonzero((lengths > narrower) & (lengths <= width))
            for first in range(0, len(fitting), MATRIX_CELLS // width):
                runs = fitting[first : first + MATRIX_CELLS // width]
                self._work_off_matrix(starts[runs], lengths[runs])
        is_long = lengths > RUN_WIDTHS[-1]
        for start, length in zip(starts[is_long].tolist(), lengths[is_long].tolist()):
            self._work_off_heap(slice(start, start + length))

    def _is_applied(
        self, place_hash: np.ndarray | int, piece_hash: np.ndarray | int
    ) -> np.ndarray | bool:
        """The keyed decision: the top half of a product of two hashes, against the dropout rate."""
        return (place_hash * piece_hash & (2**64 - 1)) >> 32 >= self._skip_below

    def _work_off_matrix(self, starts: np.ndarray, lengths: np.ndarray) -> None:
        """Each run is a column, ended by symbols that never merge. Each step pops every column's best candidate."""
        model = self._model
        n_runs = len(starts)
        depth = np.arange(lengths.max() + 1)[:, None]
        is_inside = (depth < lengths).ravel()
        source = np.minimum(starts + depth, starts + lengths - 1).ravel()
        symbols = np.where(is_inside, self._symbols.take(source), model.n_ids)
        offers = self._offers.take(source)
        places = self._places.take(source)
        cells = np.arange(len(source))
        agenda = model.priorities.take(offers) + cells
        following = cells + n_runs
        preceding = np.roll(cells, n_runs)

        def offer(
            cell: np.ndarray, left_symbol: np.ndarray, right_symbol: np.ndarray
        ) -> None:
            offers[cell] = piece = model.pairs.get(
                left_symbol, right_symbol, model.n_ids
            )
            agenda[cell] = model.priorities.take(piece) + cell

        while (
            is_open := (best := agenda.reshape(-1, n_runs).min(axis=0)) < NO_MERGE
        ).any():
            left = best.compress(is_open) & (2**POSITION_BITS - 1)
            agenda[left] = NO_MERGE
            left = left.compress(
                self._is_applied(
                    mix64(places[left]), model.piece_hashes.take(offers[left])
                )
            )
            merged = offers[left]
            right = following[left]
            before = preceding[left]
            following[left] = after = following[right]
            symbols[left], symbols[right], agenda[right], preceding[after] = (
                merged,
                -1,
                NO_MERGE,
                left,
            )
            offer(left, merged, symbols[after])
            offer(before, symbols[before], merged)
        self._symbols[source.compress(is_inside)] = symbols.compress(is_inside)

    def _work_off_heap(self, run: slice) -> None:
        model, none = self._model, self._model.n_ids
        symbols = [*self._symbols[run].tolist(), none]
        offers = self._offers[run].tolist()
        following = list(range(1, len(symbols) + 1))
        preceding = list(range(-1, len(symbols) - 1))
        place_hashes = mix64(self._places[run])
        agenda = np.sort(
            model.priorities[self._offers[run]] + np.arange(len(offers))
        ).tolist()

        def offer(cell: int) -> None:
            offers[cell] = model.pairs.get_one(
                symbols[cell], symbols[following[cell]], none
            )
            if offers[cell] != none:
                heapq.heappush(agenda, model.priorities.item(offers[cell]) + cell)

        while (best := heapq.heappop(agenda)) < NO_MERGE:
            left = best & (2**POSITION_BITS - 1)
            merged, right = offers[left], following[left]
            is_current = model.priorities.item(merged) + left == best
            if is_current and self._is_applied(
                place_hashes.item(left), model.piece_hashes.item(merged)
            ):
                symbols[left], symbols[right], offers[right] = merged, -1, none
                following[left], preceding[following[right]] = following[right], left
                offer(left)
                if left:
                    offer(preceding[left])
        self._symbols[run] = symbols[:-1]


def encode_pieces(
    docs: DataFrame,
    model_path: str | None = None,
    dropout: float = DROPOUT,
    seed: int = 0,
) -> DataFrame:
    """All rows and columns of ``docs``, with the piece ``ids`` of each whole ``text``; such a column is replaced.

    The segmentation is decided by ``seed`` and ``doc_id``: copies under different ids vary, and repeated rows do not. A
    null or empty text has no ids. Without dropout the ids are SentencePiece's own, except that a literal U+2581 is
    spelt in bytes, since its piece would come back as a space.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout must be from 0 to 1")
    model = PieceModel(model_path)

    def encode(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, keys in batches:
            for rows in chunk_slices(pc.binary_length(texts), 4 * CHUNK_LENGTH):
                yield model.encode(texts[rows], keys[rows].to_numpy(), dropout)

    key = F.xxhash64(F.lit(seed).cast("bigint"), F.col("doc_id").cast("bigint"))
    return docs.withColumn(
        "ids", F.arrow_udf(encode, "array<int>")(null_to_empty(F.col("text")), key)
    )


def decode_pieces(encoded: DataFrame, model_path: str | None = None) -> DataFrame:
    """All rows and columns of ``encoded``, with the text of its ``ids`` as ``decoded``; such a column is replaced.

    Null lists, and ids that are null, unknown or control symbols, give no text. Bytes that are no UTF-8 give U+FFFD.
    """
    model = PieceModel(model_path)

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            for rows in chunk_slices(pc.list_value_length(id_lists), CHUNK_LENGTH):
                yield model.decode(id_lists[rows])

    return encoded.withColumn(
        "decoded", F.arrow_udf(decode, "string")(F.col("ids").cast("array<int>"))
    )
