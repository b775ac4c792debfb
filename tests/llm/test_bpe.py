import hashlib
import json
import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from seqsieve.llm.bpe import BpeCodec
from seqsieve.llm.bpe_merges import Vocabulary
from seqsieve.llm.lexicon import Lexicon, compile_lexicon
from seqsieve.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, bpe_round_trip
from seqsieve.llm.token_ids import tokenizer_file
from seqsieve.llm.words import most_frequent, split_words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_edge_case_rows,
    documents,
    load_sample_rows,
)
from tests.support import to_multiset, create_df

ID_LIST_TYPE = pa.list_(pa.int32())


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(tokenizer_file(WORD_TOKENIZER)))


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary(tokenizer_file(WORD_TOKENIZER).read_text(encoding="utf-8"))


def build_lexicon(entries, directory):
    words = pa.array(entries, pa.string())
    ids = pa.array(entries.values(), ID_LIST_TYPE)
    (directory / "lexicon").write_bytes(compile_lexicon(words, ids))
    return Lexicon(str(directory / "lexicon"))


def test_round_trip_matches_reference_tokenizer(spark, data_root, tmp_path, library):
    def compute_digests(text):
        ids = library.encode(text or "", add_special_tokens=False).ids
        parts = (
            np.array(ids, "<u4"),
            library.decode(ids, skip_special_tokens=False).encode(),
        )
        return len(ids), *(hashlib.sha256(part).hexdigest() for part in parts)

    long_word = "".join(random.Random(0).choices("abcdeé", k=30_000))
    rows = [*make_edge_case_rows(), *load_sample_rows(data_root), (1, long_word, "a")]
    documents(spark, rows, "encoded", "word").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert to_multiset(bpe_round_trip(spark, str(tmp_path))) == to_multiset(
        (n, *compute_digests(t)) for n, t, _ in rows
    )


@pytest.mark.parametrize("lexicon_words", [0, 1000])
def test_lexicon_does_not_change_token_ids(spark, library, lexicon_words):
    docs = documents(
        spark, [(n, text, "a") for n, text in enumerate(EDGE_CASE_TEXTS)] * 2
    )
    codec = BpeCodec.compile(docs, tokenizer_file(WORD_TOKENIZER), lexicon_words)
    for row in (
        codec.encode(docs).withColumn("text", codec.decode("token_ids")).collect()
    ):
        assert row.token_ids == library.encode(EDGE_CASE_TEXTS[row.doc_id] or "").ids
        assert row.text == library.decode(row.token_ids, skip_special_tokens=False)


@settings(max_examples=300, deadline=None)
@given(st.text() | st.text("aAn's 1.́ "))
def test_merges_match_reference_tokenizer_on_arbitrary_text(library, vocabulary, text):
    words, _ = split_words(pa.array([text]))
    assert (
        vocabulary.encode_words(words).flatten().to_pylist() == library.encode(text).ids
    )


def encode_normalized_text(vocabulary, text):
    parts, _ = vocabulary.fold(split_words(pa.array([text]))[0])
    return vocabulary.encode_words(parts).flatten().to_pylist()


def test_only_plain_words_are_normalized(vocabulary):
    parts, n_parts = vocabulary.fold(
        pa.array(["Été,", "IT'S", "So", "?", "No..", "ß!"])
    )
    assert parts.to_pylist() == ["été", ",", "IT'S", "so", "?", "No..", "ß", "!"]
    assert n_parts.tolist() == [2, 1, 1, 1, 1, 2]


def test_normalization_preserves_ids_for_all_latin_characters(library, vocabulary):
    # Lowercase j composes with a following combining caron, but uppercase J does not.
    templates = ["{}", "{}.", "A{}b,", "J{}", "{}\u030c", "x.{}", "x{}!"]
    text = " ".join(
        template.format(chr(codepoint))
        for codepoint in range(0x370)
        for template in templates
    )
    assert encode_normalized_text(vocabulary, text) == library.encode(text).ids


@settings(max_examples=200, deadline=None)
@given(st.text("aJÉßÿ×'s1.,!\u030c "))
def test_normalization_preserves_ids_for_arbitrary_text(library, vocabulary, text):
    assert encode_normalized_text(vocabulary, text) == library.encode(text).ids


@pytest.mark.parametrize("change", ["keeps capitals", "has a plain special token"])
def test_normalization_is_skipped_for_incompatible_tokenizers(library, change):
    config = json.loads(library.to_str())
    if change == "keeps capitals":
        config["normalizer"] = None
    else:
        config["added_tokens"] += [config["added_tokens"][0] | {"content": "END"}]
    tokenizer = Tokenizer.from_str(json.dumps(config))
    text = "The END, the end. Été"
    assert (
        encode_normalized_text(Vocabulary(tokenizer.to_str()), text)
        == tokenizer.encode(text).ids
    )


def test_decoding_skips_null_and_unknown_ids(vocabulary):
    id_lists = pa.array([None, [], [0, None, -1, 10**6, 1]], ID_LIST_TYPE)
    assert vocabulary.spell(id_lists).to_pylist() == ["", "", '! "']


@settings(max_examples=100, deadline=None)
@given(
    st.dictionaries(st.text("abé", max_size=4), st.lists(st.integers(0, 2), max_size=4))
)
def test_lexicon_contains_exactly_the_compiled_entries(tmp_path_factory, entries):
    queries = [
        "".join(letters) for size in range(6) for letters in product("abé", repeat=size)
    ]
    is_found, ids = build_lexicon(entries, tmp_path_factory.mktemp("lexicon")).lookup(
        pa.array(queries)
    )
    assert (
        dict(zip(np.array(queries)[is_found], ids.to_pylist(), strict=True)) == entries
    )


def test_lexicon_shares_suffix_states(tmp_path):
    stems = enumerate("bcdfg")
    suffixes = [([], ""), ([8], "ing"), ([9], "ang")]
    entries = {
        f"{stem}alk{suffix}": [n, 7, *ids]
        for n, stem in stems
        for ids, suffix in suffixes
    }
    lexicon = build_lexicon(entries, tmp_path)
    # One state before each of the stem, a, l, k, the suffix, n, g and end-of-word, plus one after.
    assert lexicon.start + 1 == 9


def test_most_frequent_does_not_split_ties(spark):
    rows = [("a", 9), ("c", 5), ("b", 5), ("d", 1), ("long" * 99, 99)]
    counts = create_df(spark, rows, "word string, count bigint")
    actual = [
        "".join(most_frequent(counts, limit)["word"].to_pylist())
        for limit in (0, 2, 3, 9)
    ]
    assert actual == ["", "a", "abc", "abcd"]


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError):
        Vocabulary(tokenizer_file(BYTE_TOKENIZER).read_text(encoding="utf-8"))
