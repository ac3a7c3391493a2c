"""Tokenization in Spark tasks using the ``tokenizers`` library, with a per-word cache of ids.

Common BPE tokenizers pre-tokenize text into words before applying merges. A text can therefore be
split at guaranteed word boundaries, and concatenating the ids of its pieces gives the ids of the
full text. Most pieces are cache hits, so only the misses are passed to the library. Other
tokenizers fall back to encoding full texts.
"""

import codecs
import json
import os
from contextlib import suppress
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.decoders import ByteLevel
from tokenizers.pre_tokenizers import CharDelimiterSplit

from wardline.llm.arrays import lengths_to_offsets, to_lists
from wardline.llm.piece_memory import PieceCache
from wardline.llm.texts import Texts

ID_TYPE = np.dtype("<i4")

# A Python worker resets its piece cache once it exceeds this size.
_CACHE_BYTES = 128 * 2**20
_WORDS_PER_STRING = 64
_TEXTS_PER_CALL = 32

_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ÿА-я]+$"
_BREAKS, _MARKS = b" \t\r\n", b'.,;:!?)"#$%&*'


def _build_suffix_lookup(characters: str) -> np.ndarray:
    """Build a lookup of whether a text's last two bytes may end one of ``characters``."""
    table = np.zeros((256, 256), bool)
    for *prefix, last_byte in map(str.encode, characters):
        table[prefix[-1] if prefix else slice(None), last_byte] = True
    return table.ravel()


_AFTER_SPACE = _build_suffix_lookup(
    "".join(filter(str.isspace, map(chr, range(0x3001)))) + "\u180e"
)
_AFTER_LETTER = _build_suffix_lookup(
    "".join(filter(str.isalpha, map(chr, [*range(128), *range(192, 256)])))
)
_BREAK_OR_MARK = bytes(byte in _BREAKS + _MARKS for byte in range(256))

# Byte-level vocabularies map printable bytes to themselves and the rest to U+0100 onwards.
_UNPRINTABLE = [*range(33), *range(127, 161), 173]
_BYTE_LEVEL_ALPHABET = "".join(
    chr(256 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(256)
)
# This byte never occurs in valid UTF-8, so no BPE merge should involve it.
_SEPARATOR = 0xFF


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


def find_piece_boundaries(texts: Texts) -> np.ndarray:
    """Return the byte offsets where word-splitting tokenizers always split, plus text boundaries.

    The split points are the start of a whitespace run, punctuation after a letter, and a letter
    after a single newline.
    """
    data = np.frombuffer(texts.data + bytes(2), np.uint8)
    offsets = np.flatnonzero(np.frombuffer(texts.data.translate(_BREAK_OR_MARK), bool))
    prev_pair = data[offsets - 2].astype(np.uint16) << 8 | data[offsets - 1]
    current = data[offsets]
    offsets = offsets[
        np.where(
            current <= ord(" "), ~_AFTER_SPACE[prev_pair], _AFTER_LETTER[prev_pair]
        )
    ]
    line_starts = offsets[data[offsets] == ord("\n")] + 1
    is_boundary = np.zeros(len(data), bool)
    for boundaries in (
        offsets,
        line_starts[_AFTER_LETTER[data[line_starts]]],
        texts.bounds,
    ):
        is_boundary[boundaries] = True
    return np.flatnonzero(is_boundary)


def unpack_token_ids(sequences: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize packed sequences into their lengths and a flat array of token ids."""
    joined = Texts.joined(sequences)
    return np.diff(joined.bounds) // ID_TYPE.itemsize, np.frombuffer(
        joined.data, ID_TYPE
    )


def packed(lengths: np.ndarray, ids: np.ndarray) -> list[bytes]:
    """Serialize each sequence's token ids as little-endian 32-bit integers."""
    data = ids.astype(ID_TYPE, copy=False).tobytes()
    return Texts(data, lengths_to_offsets(lengths) * ID_TYPE.itemsize).each()


class Encoder:
    """A tokenizer that adds no special tokens, with truncation and padding disabled."""

    def __init__(self, definition: str):
        # Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.vocabulary_size = max(self._tokenizer.get_vocab().values()) + 1
        config = json.loads(definition)
        self.special_tokens = tuple(
            token["content"] for token in config["added_tokens"]
        )
        self._splits_words = _splits_words(config)
        use_word_model = self._splits_words and _WordModel.suits(config)
        self._encode_words = (
            _WordModel(self._tokenizer).encode if use_word_model else self._encode_whole
        )
        tokens = map(self._tokenizer.id_to_token, range(self.vocabulary_size))
        self._tokens = pa.array(tokens, pa.string())
        self._memory = PieceCache()

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the token count of each text and a flat array of all token ids."""
        if not self._splits_words:
            return self._encode_whole(texts.each())
        if self._memory.size > _CACHE_BYTES:
            self._memory = PieceCache()
        boundaries = find_piece_boundaries(texts)
        pieces = texts.between(boundaries)
        hashes = texts.hashes(boundaries[:-1], boundaries[1:])
        entries = self._memory.find(pieces, hashes)
        cache_misses = np.flatnonzero(entries == 0)
        new_pieces = pieces.take(cache_misses).dictionary_encode()
        entries[cache_misses] = self._learn(new_pieces.dictionary)[
            new_pieces.indices.to_numpy()
        ]
        self._memory.file(hashes[cache_misses], entries[cache_misses])
        lengths, ids = self._memory.ids_of(entries)
        return (
            np.diff(
                lengths_to_offsets(lengths)[np.searchsorted(boundaries, texts.bounds)]
            ),
            ids,
        )

    def decode(self, lengths: np.ndarray, ids: np.ndarray) -> pa.Array:
        """Decode each sequence to text, keeping special tokens and skipping unknown ids."""
        all_known = not self._tokens.null_count and np.all(
            (ids >= 0) & (ids < len(self._tokens))
        )
        if self._tokenizer.decoder is None and all_known:
            return pc.binary_join(to_lists(lengths, self._tokens.take(ids)), " ")
        if isinstance(self._tokenizer.decoder, ByteLevel) and all_known:
            joined = pc.binary_join(to_lists(lengths, self._token_bytes.take(ids)), b"")
            # On invalid UTF-8, fall back to the library, which inserts replacement characters.
            with suppress(pa.ArrowInvalid):
                return joined.cast(pa.string())
        sequences = [
            seq[seq >= 0].tolist()
            for seq in np.split(ids, lengths_to_offsets(lengths)[1:])[:-1]
        ]
        return pa.array(
            self._tokenizer.decode_batch(sequences, skip_special_tokens=False),
            pa.string(),
        )

    @cached_property
    def _token_bytes(self) -> pa.Array:
        """The raw bytes of each byte-level token. Other tokens are encoded as UTF-8."""
        alphabet = set(_BYTE_LEVEL_ALPHABET)
        token_bytes = (
            (
                bytes(map(_BYTE_LEVEL_ALPHABET.index, token))
                if alphabet.issuperset(token)
                else token.encode()
            )
            for token in self._tokens.to_pylist()
        )
        return pa.array(token_bytes, pa.binary())

    def _learn(self, pieces: pa.Array) -> np.ndarray:
        """Encode and cache new pieces, and return their cache entries."""
        matches = pc.match_substring_regex(
            pieces.view(pa.large_string()), _PLAIN_WORD_PATTERN
        )
        is_word = matches.to_numpy(zero_copy_only=False)
        entries = np.zeros(len(pieces), np.int64)
        for mask, encode in (
            (is_word, self._encode_words),
            (~is_word, self._encode_whole),
        ):
            subset = pieces.filter(mask).to_pylist()
            entries[mask] = self._memory.learn(subset, *encode(subset))
        return entries

    def _encode_whole(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        return _encode_texts(
            self._tokenizer, [text.decode(errors="replace") for text in texts]
        )


class _WordModel:
    """A BPE fast path for plain words, which don't need the library's preprocessing steps.

    Words are batched into a single string. The output is split back into words at end-of-word
    tokens or, if the model has none, at a separator that is not part of any merge.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._bare = Tokenizer(tokenizer.model)
        separator = _BYTE_LEVEL_ALPHABET[_SEPARATOR]
        self._suffix = tokenizer.model.end_of_word_suffix
        if self._suffix:
            self._bare.pre_tokenizer = CharDelimiterSplit(separator)
        terminator = self._suffix or separator
        vocabulary = tokenizer.get_vocab()
        self._ends = np.array(
            [n for token, n in vocabulary.items() if token.endswith(terminator)]
        )
        self._lowers = tokenizer.encode("A").ids == tokenizer.encode("a").ids
        self._drops_spaces = tokenizer.encode(" a").ids == tokenizer.encode("a").ids

    @staticmethod
    def suits(config: dict) -> bool:
        model = config["model"]
        suffix = config["model"].get("end_of_word_suffix") or ""
        return (
            model["type"] == "BPE"
            and _get_stage_steps(config["pre_tokenizer"], "pretokenizers")[-1]["type"]
            == "ByteLevel"
            and not any(map(model.get, ("continuing_subword_prefix", "ignore_merges")))
            and not any(
                token["content"].strip().isalpha() for token in config["added_tokens"]
            )
            and all(char + suffix in model["vocab"] for char in _BYTE_LEVEL_ALPHABET)
            and not suffix.isalpha()
            and bool(
                suffix
                or sum(_BYTE_LEVEL_ALPHABET[_SEPARATOR] in t for t in model["vocab"])
                == 1
            )
        )

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        batches = (
            words[n : n + _WORDS_PER_STRING]
            for n in range(0, len(words), _WORDS_PER_STRING)
        )
        _, ids = _encode_texts(self._bare, list(map(self._spelled, batches)))
        is_word_end = np.isin(ids, self._ends, kind="table")
        lengths = np.diff(np.flatnonzero(is_word_end), prepend=-1)
        return (lengths, ids) if self._suffix else (lengths - 1, ids[~is_word_end])

    def _spelled(self, words: list[bytes]) -> str:
        text = b"\n".join([*words, b""]).translate(
            None, b" " if self._drops_spaces else b""
        )
        text = text.decode().lower().encode() if self._lowers else text
        separated = text.replace(b"\n", bytes([_SEPARATOR]))
        return codecs.charmap_decode(separated, "strict", _BYTE_LEVEL_ALPHABET)[0]


class BroadcastTokenizer:
    """A tokenizer definition (a few megabytes), broadcast so executors don't need the file."""

    def __init__(self, spark: SparkSession, path: str):
        definition = Path(path).read_text(encoding="utf-8")
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    @property
    def encoder(self) -> Encoder:
        """The per-process encoder, cached in the broadcast value for reuse across tasks."""
        state = self._shared.value
        if "encoder" not in state:
            state["encoder"] = Encoder(state["definition"])
        return state["encoder"]


def _encode_texts(
    tokenizer: Tokenizer, texts: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    # Encoding objects are large, so use small batches to limit memory usage.
    batches = (
        texts[n : n + _TEXTS_PER_CALL] for n in range(0, len(texts), _TEXTS_PER_CALL)
    )
    results = (
        tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        for batch in batches
    )
    sequences = [encoding.ids for encoding in chain.from_iterable(results)]
    return np.fromiter(map(len, sequences), np.int64), np.fromiter(
        chain.from_iterable(sequences), ID_TYPE
    )


def _get_stage_steps(stage: dict | None, steps_key: str) -> list[dict]:
    return [] if stage is None else stage.get(steps_key, [stage])


def _splits_words(config: dict) -> bool:
    """Check that the tokenizer is known to split at every :func:`find_piece_boundaries` offset."""

    def is_byte_level(step: dict) -> bool:
        return step["type"] == "ByteLevel" and not step["add_prefix_space"]

    def is_single_piece(token: dict) -> bool:
        num_pieces = (
            len(find_piece_boundaries(Texts.joined([b"a" + token["content"].encode()])))
            - 1
        )
        return num_pieces == 1 and not (
            token["lstrip"] or token["rstrip"] or token["single_word"]
        )

    normalizers = _get_stage_steps(config["normalizer"], "normalizers")
    pre_tokenizers = _get_stage_steps(config["pre_tokenizer"], "pretokenizers")
    return (
        any(step == _WORD_SPLIT or step.get("use_regex") for step in pre_tokenizers[:1])
        and all(step == _WORD_SPLIT or is_byte_level(step) for step in pre_tokenizers)
        and all(step in _LOCAL_NORMALIZERS for step in normalizers)
        and all(map(is_single_piece, config["added_tokens"]))
    )
