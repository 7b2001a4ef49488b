"""Encode and decode text with a byte-level BPE tokenizer, using a precompiled lexicon.

About 100,000 distinct words make up most of a corpus. Spark counts the words and applies the BPE
merges to the frequent ones once. These are compiled into a minimal acyclic transducer from words to
token ids, stored in a flat file that each executor fetches once and memory-maps. Encoding looks up
each word in the transducer and falls back to the merges only on a miss. Token ids match those of
the tokenizers library regardless of the lexicon.
"""

import json
import sys
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, normalizers

from tillframe.llm.corpus import apply_kernel, with_kernel_columns
from tillframe.llm.kernels.arrays import to_list_array, release_memory, releasing_memory
from tillframe.llm.kernels.byte_pairs import (
    LETTER,
    NUMBER,
    SPACE,
    Tables,
    count_words,
    decode_batch,
    encode_batch,
    merge_batch,
    round_trip_batch,
)
from tillframe.llm.kernels.transducer import compile_arcs
from tillframe.sources import paths
from tillframe.workspace import create_scratch_folder

MAX_WORDS = 2**17
MAX_WORD_BYTES = 32

_IDS_FIELD = "token_ids array<int>"
_TEXT_FIELD = "decoded_text string"
# Encoding needs more memory per byte of text than the other kernels.
_SLICE_BYTES = 2**20
_WORDS_PER_SHARD = 512
# Byte-level vocabularies map these bytes to the same code point, and the rest to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


@dataclass(frozen=True)
class Lexicon:
    """A handle to a compiled tokenizer, which stays on the executors until the application ends."""

    file_name: str
    n_words: int
    n_arcs: int


@releasing_memory()
def compile_lexicon(
    docs: DataFrame, tokenizer_path: str, max_words: int = MAX_WORDS
) -> Lexicon:
    """Compile a lexicon of the most frequent words in all of ``docs`` for a ``.json`` tokenizer.

    The lexicon holds at most ``max_words`` words of up to ``MAX_WORD_BYTES`` each, plus the special
    tokens. Raises ``ValueError`` if the tokenizer is not plain byte-level BPE.
    """
    tables, special_tokens = _read_tokenizer(tokenizer_path)
    release_memory()
    top_words = _frequent_words(docs, tables, max_words)
    encoded_words = apply_kernel(
        top_words, partial(merge_batch, tables=tables), "word binary, ids array<int>"
    )
    words = encoded_words.toArrow()
    arcs = compile_arcs(
        dict(chain([(b"", ())], _iter_lexicon_entries(words), special_tokens.items()))
    )
    return Lexicon(
        _distribute_tables(docs.sparkSession, tables | arcs),
        len(words),
        len(arcs["arc_keys"]),
    )


def encode(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Tokenize each document into a ``token_ids`` column.

    No special tokens are inserted, and there is no truncation or padding. Special token strings in
    the text are encoded as those tokens. Null text produces no tokens. Document ids are ignored,
    and duplicate rows are all encoded.
    """
    kernel = partial(encode_batch, lexicon_file=lexicon.file_name)
    return with_kernel_columns(docs, ["text"], kernel, _IDS_FIELD, _SLICE_BYTES)


def decode(encoded: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded_text`` column, including special tokens.

    Null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    kernel = partial(decode_batch, lexicon_file=lexicon.file_name)
    return with_kernel_columns(encoded, ["token_ids"], kernel, _TEXT_FIELD)


def round_trip(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Apply :func:`encode` then :func:`decode`, with one Python worker per task instead of two."""
    kernel = partial(round_trip_batch, lexicon_file=lexicon.file_name)
    return with_kernel_columns(
        docs, ["text"], kernel, f"{_IDS_FIELD}, {_TEXT_FIELD}", _SLICE_BYTES
    )


def _frequent_words(docs: DataFrame, tables: Tables, max_words: int) -> DataFrame:
    """Return the most frequent words per hash shard, which avoids ranking them all in one task."""
    schema = "word binary, occurrences long"
    word_counts = (
        apply_kernel(
            docs.select("text"),
            partial(count_words, tables=tables),
            schema,
            _SLICE_BYTES,
        )
        .filter(F.length("word") <= MAX_WORD_BYTES)
        .groupBy("word")
        .agg(F.sum("occurrences").alias("occurrences"))
        .filter(F.col("occurrences") > 1)
    )
    n_shards = max(max_words // _WORDS_PER_SHARD, 1)
    shard_window = Window.partitionBy(F.pmod(F.xxhash64("word"), F.lit(n_shards)))
    rank = F.row_number().over(shard_window.orderBy(F.desc("occurrences"), "word"))
    ranked = word_counts.withColumn("place", rank)
    return ranked.filter(F.col("place") <= max_words // n_shards).select("word")


def _iter_lexicon_entries(words: pa.Table) -> Iterator[tuple[bytes, tuple[int, ...]]]:
    """Yield each word and its token ids, converting to Python lists one small batch at a time."""
    for batch in words.to_batches(_WORDS_PER_SHARD):
        yield from zip(batch["word"].to_pylist(), map(tuple, batch["ids"].to_pylist()))


def _read_tokenizer(path: str) -> tuple[dict[str, pa.Array], dict[bytes, tuple[int]]]:
    """Load a tokenizer and return the kernels' lookup tables and the special token ids."""
    config = json.loads(Tokenizer.from_file(path).to_str())
    if not _is_byte_level_bpe(config):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    vocab = config["model"]["vocab"]
    merges = config["model"]["merges"]
    special_tokens = {
        token["content"].encode(): (token["id"],) for token in config["added_tokens"]
    }

    unprintable = sorted({*range(256)} - {*_PRINTABLE_BYTES})
    char_to_byte = {chr(value): value for value in _PRINTABLE_BYTES}
    char_to_byte |= {
        chr(0x100 + offset): value for offset, value in enumerate(unprintable)
    }
    id_to_bytes = {token_id: text for text, (token_id,) in special_tokens.items()}
    id_to_bytes |= {
        i: bytes(map(char_to_byte.get, token))
        for token, i in vocab.items()
        if i not in id_to_bytes
    }

    pairs = np.array([vocab[left] << 32 | vocab[right] for left, right in merges])
    tables = {
        "classes": _character_classes(),
        "special": pa.array(list(special_tokens), pa.binary()),
        "byte_ids": pa.array(
            [vocab[char] for char in sorted(char_to_byte, key=char_to_byte.get)]
        ),
        "pairs": pa.array(np.sort(pairs)),
        "pair_ranks": pa.array(np.argsort(pairs)),
        "merged_ids": pa.array([vocab[left + right] for left, right in merges]),
        "vocabulary": pa.array(
            [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 1)]
        ),
    }
    return tables, special_tokens


def _is_byte_level_bpe(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_flags = ("lstrip", "rstrip", "single_word")
    return (
        (model["type"], pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and config["normalizer"] is None
        and (pre_tokenizer["use_regex"], pre_tokenizer["add_prefix_space"])
        == (True, False)
        and not any(model[option] for option in unsupported_options)
        and not any(
            token[flag]
            for token in config["added_tokens"]
            for flag in unsupported_flags
        )
    )


@cache
def _character_classes() -> pa.Array:
    """Classify every code point with the tokenizers library, to match its Unicode version."""
    code_points = np.r_[0:0xD800, 0xE000 : sys.maxunicode + 1].astype("<u4")
    all_chars = code_points.tobytes().decode("utf-32-le")
    classes = np.zeros(sys.maxunicode + 1, np.uint8)
    for char_class, pattern in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (SPACE, r"\s")):
        matched = normalizers.Replace(
            Regex(f"[^{pattern}]{{1,999}}"), ""
        ).normalize_str(all_chars)
        classes[np.frombuffer(matched.encode("utf-32-le"), "<u4")] = char_class
    return pa.array(classes)


def _distribute_tables(spark: SparkSession, tables: Tables) -> str:
    """Write the tables to one shared Arrow file and return the name executors use to fetch it."""
    columns = {
        name: to_list_array(values, [len(values)]) for name, values in tables.items()
    }
    batch = pa.record_batch(columns)
    buffer = pa.BufferOutputStream()
    with pa.ipc.new_file(buffer, batch.schema) as writer:
        writer.write_batch(batch)

    file_name = f"lexicon-{uuid.uuid4().hex}.arrow"
    filesystem, path = paths.get_fs_and_path(
        spark, paths.join(create_scratch_folder(spark, "lexicon"), file_name)
    )
    stream = filesystem.create(path)
    try:
        stream.write(buffer.getvalue().to_pybytes())
    finally:
        stream.close()
    spark.sparkContext.addFile(filesystem.makeQualified(path).toUri().toString())
    return file_name
