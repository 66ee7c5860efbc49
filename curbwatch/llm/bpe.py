"""A tokenizer as tasks use it: encoding stretches of text, joining their encodings exactly, and decoding."""

import re
from array import array
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from curbwatch.llm.arrays import to_list_array, counts_to_offsets, find_list_indices
from curbwatch.llm.blocks import CharacterClassifier, TextBlock, as_bytes

_LETTER, _OTHER, _STOP, _ODD_SPACE, _SPACE = range(5)
_CLASSES = dict.fromkeys(".,;:!?", _STOP) | dict.fromkeys(" \t\r\n", _SPACE)
# No letter below this code point combines with another one.
_END_OF_LATIN = 0x250
_PROBE_TEXT = "It's  a\ttest,\nof \n 12 345  BördeRs . Really?!\n\nYes.\n"
# About 25 MB in each Python worker.
_MAX_CACHED_WORDS = 170_000
_FIRST_REACH = 8


class _WordIdCache(dict):
    """The ids of words, asked of the tokenizer when first needed.

    A word that consists of letters with a known `spelling` is one pre-token, and goes straight to the BPE model.
    """

    def __init__(self, tokenizer: Tokenizer, id_type: str, spelling: dict[int, str]):
        super().__init__()
        self._encode = tokenizer.encode
        self._tokenize = tokenizer.model.tokenize
        self._id_type, self._spelling = id_type, spelling
        self.letters = "".join(map(chr, spelling)).replace(" ", "")
        self._is_plain = re.compile(
            f" ?[{self.letters}]+" if self.letters else "(?!)"
        ).fullmatch

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= _MAX_CACHED_WORDS:
            # Common words turn up early, so the newest ones make room.
            for _ in range(_MAX_CACHED_WORDS // 3):
                self.popitem()
        if self._is_plain(text := word.decode()):
            ids = [token.id for token in self._tokenize(text.translate(self._spelling))]
        else:
            ids = self._encode(text, add_special_tokens=False).ids
        return self.setdefault(word, array(self._id_type, ids).tobytes())


def _spelling(tokenizer: Tokenizer) -> dict[int, str]:
    """How the Latin letters, and a blank in front of them, come out of normalizing and pre-tokenizing."""

    def pre_tokens(text: str) -> list[str]:
        normalized = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [
            pre_token
            for pre_token, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    spelled = {
        code: pre_tokens(f"{chr(code)}a")
        for code in range(_END_OF_LATIN)
        if chr(code).isalpha() or code == 32
    }
    return {
        code: found[0].removesuffix("a")
        for code, found in spelled.items()
        if len(found) == 1
    }


class Codec:
    """Gives the ids of the tokenizers library, without special tokens added, truncation or padding.

    Texts are split into words at places that no token reaches across, and each distinct word is encoded once.
    Sequences of ids are handled as the bytes of small integers, which are cheap to send, to join and to compare.
    """

    def __init__(self, definition: str):
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.vocabulary_size = tokenizer.get_vocab_size()
        self._id_type = np.dtype(
            np.uint16 if self.vocabulary_size <= 2**16 else np.uint32
        )
        self._tokens = pa.array(
            map(tokenizer.id_to_token, range(self.vocabulary_size)), pa.string()
        )

        probe = " ".join(
            [
                _PROBE_TEXT,
                *(
                    token.content
                    for token in tokenizer.get_added_tokens_decoder().values()
                ),
            ]
        )
        for spelling in (_spelling(tokenizer), {}) if tokenizer.pre_tokenizer else ():
            self._words = _WordIdCache(tokenizer, self._id_type.char, spelling)
            self._classes = CharacterClassifier(self._classify)
            [ids] = self.as_column(self.encode([probe.encode()])).to_pylist()
            if ids == tokenizer.encode(probe, add_special_tokens=False).ids:
                return
        raise ValueError("Only tokenizers whose tokens don't span words are supported")

    def _classify(self, char: str) -> int:
        return (
            _LETTER
            if char in self._words.letters
            else _CLASSES.get(char, _ODD_SPACE if char.isspace() else _OTHER)
        )

    def _borders(self, block: TextBlock) -> np.ndarray:
        """Where texts and white space begin, punctuation follows a letter, or a letter follows a lone line break."""
        classes = self._classes.of(block)
        is_border = np.zeros(len(block.data) + 1, bool)
        before, here = classes[:-1], classes[1:]
        is_border[1:-1] = (before < _ODD_SPACE) & (here == _SPACE) | (
            before == _LETTER
        ) & (here == _STOP)
        is_border[1:-1] |= (
            is_border[:-2] & (block.data[:-1] == ord("\n")) & (here == _LETTER)
        )
        is_border[block.bounds] = True
        return np.flatnonzero(is_border)

    def encode(self, texts: pa.Array | Sequence[bytes]) -> list[bytes]:
        block = TextBlock(texts)
        borders = self._borders(block)
        words = block.cut_at(borders).dictionary_encode()
        ids = pa.array(
            list(map(self._words.__getitem__, as_bytes(words.dictionary))), pa.binary()
        ).take(words.indices)
        return as_bytes(
            pc.binary_join(
                to_list_array(ids, np.searchsorted(borders, block.bounds)), b""
            )
        )

    def stitch(
        self, block: TextBlock, cuts: np.ndarray, pieces: Sequence[bytes]
    ) -> list[bytearray]:
        """The ids of a block's texts, from those of the pieces between any `cuts` that include the texts' bounds."""
        texts = find_list_indices(cuts[:-1], block.bounds)
        ids = [bytearray() for _ in block.bounds[1:]]
        repairs = self._repairs(block, block.bounds[texts], cuts[:-1], cuts[1:])
        for text, piece, (before, after, across) in zip(
            texts.tolist(), pieces, repairs
        ):
            if not (ids[text].endswith(before) and piece.startswith(after)):
                raise ValueError("A token of this tokenizer spans words")
            ids[text][len(ids[text]) - len(before) :] = across + piece[len(after) :]
        return ids

    def _repairs(
        self, block: TextBlock, begins: np.ndarray, joins: np.ndarray, ends: np.ndarray
    ) -> list[tuple[bytes, bytes, bytes]]:
        """For a window around each join: the ids before it and after it, and those across it that replace them.

        A window is doubled and encoded anew until its outermost tokens are exactly the same with and without the cut.
        """
        borders = self._borders(block)
        one_id = self._id_type.itemsize
        repairs = [(b"", b"", b"")] * len(joins)
        unsettled = np.flatnonzero(joins > begins)
        reach = _FIRST_REACH
        while len(unsettled):
            begin, join, end = begins[unsettled], joins[unsettled], ends[unsettled]
            start = borders[find_list_indices(np.maximum(join - reach, begin), borders)]
            stop = np.minimum(
                borders[np.searchsorted(borders, np.minimum(join + reach, end))], end
            )
            windows = (
                self.encode(block.slices(*window))
                for window in ((start, join), (join, stop), (start, stop))
            )
            left_agrees = start == begin
            right_agrees = stop == end
            for place, (before, after, across) in enumerate(zip(*windows)):
                repairs[unsettled[place]] = before, after, across
                left_agrees[place] |= across.startswith(before[:one_id])
                right_agrees[place] |= across.endswith(after[-one_id:])
            unsettled = unsettled[~(left_agrees & right_agrees)]
            reach = 2 * reach
        return repairs

    def as_column(self, sequences: Sequence[bytes]) -> pa.ListArray:
        sizes = np.fromiter(map(len, sequences), np.int64) // self._id_type.itemsize
        return to_list_array(
            np.frombuffer(b"".join(sequences), self._id_type).astype(np.int32),
            counts_to_offsets(sizes),
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The texts of lists of known ids, special tokens included."""
        if self._tokenizer.decoder:
            texts = (
                self._tokenizer.decode(
                    row.values.to_numpy().tolist(), skip_special_tokens=False
                )
                for row in ids
            )
            return pa.array(texts, pa.string())
        # Without a decoder, the library joins the tokens by blanks.
        return pc.binary_join(
            to_list_array(
                self._tokens.take(ids.flatten()), counts_to_offsets(ids.value_lengths())
            ),
            " ",
        )
