"""Token ids, decoded texts and token counts match the reference tokenizer libraries."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models

from tests.comparing import assert_same_rows, to_rows
from tests.llm.corpora import sha256, read_table_rows, with_clashing_columns
from tillframe.llm import bpe, queries
from tillframe.llm.kernels.transducer import compile_arcs, transduce
from tillframe.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, tokenizer_path
from tillframe.llm.token_counts import count_tokens, load_counter
from tillframe.sources.tables import create_small_table

TEXT_FRAGMENTS = [
    *(
        "the",
        "The",
        "ing",
        "s",
        "t",
        "re",
        "ll",
        "l",
        "d",
        "'",
        "'",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
    ),
    *("\t", "\u00a0", "\u0085", "\u3000", "\x1c", "\x00", "▁", "12", "½", "!", "..."),
    *("é", "e\u0301", "\u0301", "Σ", "İ", "字", "😀"),
    *("<|endoftext|>", "<|startoftext|>", "<|endof", "text|>", "<s>"),
]


@pytest.fixture(scope="module")
def tricky_rows(odd_rows):
    rng = random.Random(5)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 14))) for _ in range(3000)
    ]
    code_points = [cp for cp in range(0, 0x110000, 7) if not 0xD800 <= cp < 0xE000]
    texts += [
        "a".join(map(chr, code_points)),
        "".join(rng.choices("etaoin", k=5000)),
        " " * 999,
    ]
    texts += [
        "ends in <|endof",
        "text|> begins",
        "it'",
        "s",
        "<|endoftext|><|endoftext|>",
    ]
    return [*enumerate(texts, 1000), *odd_rows]


def reference_token_ids(tokenizer_name, texts):
    texts = [text or "" for text in texts]
    if tokenizer_name.endswith(".model"):
        return SentencePieceProcessor(model_file=tokenizer_path(tokenizer_name)).encode(
            texts
        )
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_name))
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


@pytest.mark.parametrize("max_words", [0, 2000])
def test_encoding_matches_reference_for_any_lexicon_size(
    documents, tricky_rows, max_words
):
    docs_df = with_clashing_columns(documents(tricky_rows))
    lexicon = bpe.compile_lexicon(docs_df, tokenizer_path(BYTE_TOKENIZER), max_words)
    assert 0.9 * max_words <= lexicon.n_words <= max_words
    decoded_df = bpe.decode(bpe.encode(docs_df, lexicon), lexicon)
    texts, ids, decoded_texts = zip(
        *to_rows(decoded_df.select("text", "token_ids", "decoded_text"))
    )
    assert len(texts) == len(tricky_rows)
    for text, actual, expected, decoded in zip(
        texts, ids, reference_token_ids(BYTE_TOKENIZER, texts), decoded_texts
    ):
        assert (actual, decoded) == (expected, text or "")


def test_decoding_matches_reference_for_arbitrary_ids(spark, documents):
    rng = random.Random(6)
    path = tokenizer_path(BYTE_TOKENIZER)
    id_lists = [
        rng.choices([*range(256), 50256, 60_000], k=rng.randint(0, 9))
        for _ in range(500)
    ]
    encoded_df = create_small_table(
        spark, [(ids,) for ids in [*id_lists, None]], "token_ids array<int>"
    )
    decoded_df = bpe.decode(encoded_df, bpe.compile_lexicon(documents([]), path))
    expected = Tokenizer.from_file(path).decode_batch(
        id_lists, skip_special_tokens=False
    )
    assert_same_rows(decoded_df, [*zip(id_lists, expected), (None, "")])


def test_rejects_non_byte_level_tokenizer(documents):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.compile_lexicon(documents([]), tokenizer_path(WORD_TOKENIZER))


WORDS = st.text("abc", max_size=5).map(str.encode)


@settings(deadline=None)
@given(
    st.dictionaries(WORDS, st.lists(st.integers(0, 2)).map(tuple), min_size=1),
    st.lists(WORDS),
)
def test_transducer_maps_only_lexicon_words(lexicon, extra_words):
    words = [*lexicon, *extra_words]
    is_known, ids = transduce(compile_arcs(lexicon), pa.array(words))
    assert is_known.tolist() == [word in lexicon for word in words]
    assert ids.to_pylist() == [list(lexicon[word]) for word in words if word in lexicon]


def test_transducer_shares_suffixes():
    stems = {b"a": 1, b"b": 2, b"c": 3}
    suffixes = {b"ing": 4, b"ed": 5}
    lexicon = {
        stem + suffix: (stems[stem], suffixes[suffix])
        for stem in stems
        for suffix in suffixes
    }
    # One arc per stem, one per suffix letter, and one shared end-of-word arc.
    assert len(compile_arcs(lexicon)["arc_keys"]) == 3 + 5 + 1


@pytest.mark.parametrize(
    "name", [WORD_TOKENIZER, BYTE_TOKENIZER, "piece_bpe_32k.model"]
)
def test_splitting_text_preserves_token_counts(documents, tricky_rows, name):
    assert b" " in load_counter(tokenizer_path(name)).separators
    docs_df = with_clashing_columns(documents(tricky_rows))
    counts_df = count_tokens(docs_df, tokenizer_path(name), limit=5, batch_bytes=20_000)
    expected_counts = map(
        len, reference_token_ids(name, [text for _, text in tricky_rows])
    )
    assert_same_rows(
        counts_df.select("doc_id", "n_bytes", "n_tokens", "over_limit"),
        [
            (i, len((text or "").encode()), n, n > 5)
            for (i, text), n in zip(tricky_rows, expected_counts)
        ],
    )


def test_does_not_split_text_where_token_can_span_separator(documents, tmp_path):
    vocabulary = {"a": 0, " ": 1, "b": 2, "a ": 3, "a b": 4}
    path = str(tmp_path / "phrases.json")
    Tokenizer(models.BPE(vocabulary, [("a", " "), ("a ", "b")])).save(path)
    assert count_tokens(documents(["a b"]), path).first().n_tokens == 1


def test_empty_input_and_null_text_produce_no_tokens(documents):
    lexicon = bpe.compile_lexicon(documents([]), tokenizer_path(BYTE_TOKENIZER))
    assert to_rows(bpe.decode(bpe.encode(documents([]), lexicon), lexicon)) == []
    null_text_df = bpe.decode(bpe.encode(documents([None]), lexicon), lexicon)
    assert to_rows(null_text_df) == [(0, None, [], "")]
    assert to_rows(count_tokens(documents([]), tokenizer_path(WORD_TOKENIZER))) == []
    assert (
        count_tokens(documents([None]), tokenizer_path(WORD_TOKENIZER)).first().n_tokens
        == 0
    )


def test_queries_match_reference_for_every_document(spark, sample_dir):
    doc_ids, texts = zip(*read_table_rows(sample_dir, "documents", "doc_id", "text"))
    expected_encodings = zip(doc_ids, texts, reference_token_ids(BYTE_TOKENIZER, texts))
    assert_same_rows(
        queries.bpe_round_trip(spark, sample_dir),
        [
            (i, len(ids), sha256(",".join(map(str, ids))), sha256(text))
            for i, text, ids in expected_encodings
        ],
    )
    expected_counts = zip(
        doc_ids, texts, map(len, reference_token_ids(WORD_TOKENIZER, texts))
    )
    assert_same_rows(
        queries.token_counts(spark, sample_dir),
        [(i, len(text.encode()), n, n > 2048) for i, text, n in expected_counts],
    )
