import hashlib
import random
from os.path import commonprefix

import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    make_documents,
    make_edge_case_documents,
    edge_case_rows,
    generate_text,
    tokenizer_path,
)
from tests.support import assert_same_rows, rows_of
from twoarm.frames import create_local_df
from twoarm.llm import queries
from twoarm.llm.bpe import (
    Codec,
    compile_codec,
    decode_documents,
    encode_documents,
    encode_and_decode_documents,
)
from twoarm.llm.byte_pairs import TOKEN_IDS_TYPE, BytePairs
from twoarm.llm.transducer import Transducer

TEXT_FRAGMENTS = [
    *"' 's 't 're 've 'm 'll 'd 'S s l e a aa é 日 1 ² . < <|endoftext|> <|endof text|> 🍂".split(),
    *(" ", "  ", "\n", "\t", "\r\n", " ", "\x1c", "\x85", " ", "́", "\x00"),
]
LEXICONS = st.dictionaries(
    st.text("abé", min_size=1, max_size=4), st.lists(st.integers(0, 1))
)


@pytest.fixture(scope="module")
def path():
    return tokenizer_path("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def codec(path):
    vocabulary = BytePairs.from_file(path)
    words = [" a", " aa", "'s", "a", "sa", "é"]
    ids = vocabulary.merge(pa.array(words)).to_pylist()
    return Codec(vocabulary, build_transducer(dict(zip(words, ids))))


def build_transducer(lexicon):
    return Transducer.compile(
        sorted((word.encode(), ids) for word, ids in lexicon.items())
    )


def reference_token_ids(tokenizer, texts):
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@given(LEXICONS, st.lists(st.text("abéz", max_size=5)))
def test_transducer_lookup_matches_lexicon(lexicon, extra_words):
    words = [*extra_words, *lexicon]
    is_known, ids = build_transducer(lexicon).look_up(pa.array(words, pa.string()))
    assert is_known.tolist() == [word in lexicon for word in words]
    assert ids.to_pylist() == [lexicon[word] for word in words if word in lexicon]


@given(LEXICONS.filter(bool))
def test_transducer_has_minimal_state_count(lexicon):
    words = {word.encode(): tuple(ids) for word, ids in lexicon.items()}
    residuals = set()
    for prefix in {word[:length] for word in words for length in range(len(word) + 1)}:
        suffixes = {
            word[len(prefix) :]: ids
            for word, ids in words.items()
            if word.startswith(prefix)
        }
        num_emitted = len(commonprefix(list(suffixes.values())))
        residuals.add(
            frozenset((suffix, ids[num_emitted:]) for suffix, ids in suffixes.items())
        )
    assert build_transducer(lexicon).states == len(residuals) + 1


@settings(max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(), max_size=4
    )
)
def test_encode_matches_reference_and_round_trips(codec, library, texts):
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == reference_token_ids(library, texts)
    assert codec.vocabulary.decode(ids).to_pylist() == texts


def test_encodes_long_words_and_all_unicode_planes(codec, library):
    long_word = "".join(random.Random(0).choices("etaoinshr", k=100_000))
    unicode_sample = "a".join(
        chr(code) for code in range(1, 0x110000, 37) if not 0xD800 <= code < 0xE000
    )
    texts = [
        long_word,
        "a" * 50_001,
        "=" * 33,
        "=" * 32,
        " " * 1000 + "x",
        "日本" * 500,
        unicode_sample,
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == reference_token_ids(
        library, texts
    )


@given(
    st.lists(st.lists(st.integers(0, 300) | st.integers(50_250, 50_260)), max_size=3)
)
def test_decode_matches_reference(codec, library, id_lists):
    expected = [library.decode(ids, skip_special_tokens=False) for ids in id_lists]
    assert (
        codec.vocabulary.decode(pa.array(id_lists, TOKEN_IDS_TYPE)).to_pylist()
        == expected
    )


def test_codec_file_is_memory_mapped(codec, tmp_path):
    (tmp_path / "codec").write_bytes(codec.to_bytes())
    allocated_before = pa.total_allocated_bytes()
    mapped_codec = Codec.map_file(str(tmp_path / "codec"))
    assert pa.total_allocated_bytes() <= allocated_before and mapped_codec == codec


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        BytePairs.from_file(tokenizer_path("word_bpe_49k.json"))


def test_lexicon_contains_most_frequent_corpus_words(spark, path):
    documents = make_documents(
        spark, [" one two tied", " one two also", " one two tied also lone"]
    )
    words = pa.array([" one", " two", " tied", " also", " lone"])
    for max_words, num_known in ((3, 2), (100, 4)):
        is_known, _ = compile_codec(documents, path, max_words).lexicon.look_up(words)
        assert is_known.tolist() == [True] * num_known + [False] * (5 - num_known)


@pytest.mark.parametrize("max_words", [0, 300])
def test_edge_case_encoding_is_independent_of_lexicon_size(
    spark, path, library, max_words
):
    documents = make_edge_case_documents(spark)
    codec = compile_codec(documents, path, max_words)
    doc_ids, texts = zip(*((id_, text or "") for id_, text, _, _ in edge_case_rows()))
    encoded_df = encode_documents(documents, codec)
    assert_same_rows(
        rows_of(encoded_df), zip(doc_ids, reference_token_ids(library, texts))
    )
    assert_same_rows(rows_of(decode_documents(encoded_df, codec)), zip(doc_ids, texts))


def test_handles_invalid_token_ids_and_empty_input(spark, path, codec):
    rows = [(1, None), (2, []), (3, [64, None, -1, 10**6, 50256]), (None, [172])]
    decoded_df = decode_documents(
        create_local_df(spark, rows, "doc_id bigint, ids array<int>"), codec
    )
    assert rows_of(decoded_df) == [(None, "�"), (1, ""), (2, ""), (3, "a<|endoftext|>")]
    empty_df = make_documents(spark, [])
    unfitted_codec = compile_codec(empty_df, path)
    assert encode_and_decode_documents(empty_df, unfitted_codec).isEmpty()
    assert encode_and_decode_documents(
        make_documents(spark, [generate_text(0, 9)]), unfitted_codec
    ).first().decoded == generate_text(0, 9)


def test_sample_document_round_trips_match_reference(spark, sample_dir, library):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    documents_pdf = pd.read_parquet(f"{sample_dir('sf0.01')}/documents.parquet")
    expected = [
        (
            id_,
            len(ids),
            sha256_hex(",".join(map(str, ids))),
            sha256_hex(library.decode(ids, False)),
        )
        for id_, ids in zip(
            documents_pdf.doc_id, reference_token_ids(library, documents_pdf.text)
        )
    ]
    assert_same_rows(
        rows_of(queries.token_round_trips(spark, sample_dir("sf0.01"))), expected
    )
