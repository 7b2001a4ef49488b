"""Count the tokens of texts exactly as a tokenizer would, without keeping the tokens.

Texts reach Python as Arrow batches, which are re-cut to equal numbers of bytes. Each text is split
at boundaries that no token can cross, so a very long one never reaches the tokenizer whole, and a
piece that a batch holds many times is encoded once. Only the lengths come back.
"""

import re
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tillframe.llm.corpus import with_kernel_columns
from tillframe.llm.kernels.lengths import (
    TokenCounter,
    sentencepiece_lengths,
    tokenizers_lengths,
)

CONTEXT_TOKENS = 2048
BATCH_BYTES = 16 * 2**20

# How vocabularies spell each separator: as itself, as a byte-level symbol or as a space mark.
_SEPARATOR_VARIANTS = {" ": " Ġ▁", "\n": "\nĊ", "\t": "\tĉ"}
_PROBE_WORDS = (
    "the",
    "Word.",
    "it's",
    "'s",
    "1234",
    "(x)",
    "é",
    "\u0301",
    "字",
    "😀",
    "",
    "\u00a0",
)


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    limit: int = CONTEXT_TOKENS,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add ``n_bytes`` of UTF-8, ``n_tokens`` and ``over_limit`` to each document.

    ``tokenizer_path`` is a ``.json`` file of the tokenizers library or a SentencePiece ``.model``;
    executors need not be able to read it. Nothing is added to a text, cut off it or padded, and
    special strings inside it count as that library counts them by default.

    A null text has no bytes and no tokens. Ids play no part, and repeated rows are all counted.
    """
    counter = load_counter(tokenizer_path)
    counted = with_kernel_columns(
        docs, ["text"], counter, "n_bytes long, n_tokens long", batch_bytes
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def load_counter(tokenizer_path: str) -> TokenCounter:
    """A counter that cuts texts only where this tokenizer allows it.

    A separator is safe if no token holds it after a word, and if cutting there changes the count
    of no pair of probe words. A tokenizer with no safe separator gets its texts whole.
    """
    if tokenizer_path.endswith(".model"):
        processor = SentencePieceProcessor(model_file=tokenizer_path)
        lengths, special = partial(sentencepiece_lengths, processor), []
        vocabulary = processor.id_to_piece(list(range(len(processor))))
    else:
        tokenizer = Tokenizer.from_file(tokenizer_path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        lengths, vocabulary = partial(tokenizers_lengths, tokenizer), list(
            tokenizer.get_vocab()
        )
        added = tokenizer.get_added_tokens_decoder().values()
        special = {
            (t.lstrip, t.rstrip, t.single_word): t.content for t in added
        }.values()

    words, blank = [*_PROBE_WORDS, *special], "".join(_SEPARATOR_VARIANTS.values())
    # In a byte-level vocabulary, the last symbol of a no-break space.
    blank += "ł"

    def is_safe(separator: str, adds_space: bool) -> bool:
        if any(
            map(
                re.compile(f"[^{blank}][{_SEPARATOR_VARIANTS[separator]}]").search,
                vocabulary,
            )
        ):
            return False
        probes = [f"a {left}{separator}{right} z" for left in words for right in words]
        counter = TokenCounter(lengths, separator.encode(), adds_space)
        return counter(pa.record_batch({"text": probes}))[
            "n_tokens"
        ].tolist() == lengths(probes)

    for adds_space in (False, True):
        if separators := "".join(
            mark for mark in _SEPARATOR_VARIANTS if is_safe(mark, adds_space)
        ):
            return TokenCounter(lengths, separators.encode(), adds_space)
    return TokenCounter(lengths)
