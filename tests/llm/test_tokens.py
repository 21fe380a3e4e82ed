from __future__ import annotations

import os
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cardwatch.llm import jobs
from cardwatch.llm.tokens import BytePairEncoding, count_tokens
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_prose
from tests.support import index_by, get_query_plan

FRAGMENTS = [
    *"'''   stmdaS1.!\n\t\x85\x1c\N{NO-BREAK SPACE}é²汉\U0001f600",
    "re",
    "ve",
    "ll",
]
FRAGMENTS += ["the", "<|endoftext|>", "<|"]


@pytest.fixture(scope="module")
def path() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def encoding(path) -> BytePairEncoding:
    return BytePairEncoding.from_file(path)


@pytest.fixture(scope="module")
def by_library(path):
    tokenizer = Tokenizer.from_file(str(path))
    return lambda texts: [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


def get_token_counts(encoding: BytePairEncoding, texts: list[str]) -> list[int]:
    return encoding.count(pa.array(texts).cast(pa.binary())).to_pylist()


@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join) | st.text(),
        min_size=1,
    )
)
@settings(deadline=None, max_examples=300)
def test_counts_match_reference_tokenizer(encoding, by_library, texts):
    assert get_token_counts(encoding, texts) == by_library(texts)


def test_counts_match_reference_tokenizer_across_unicode_scripts(encoding, by_library):
    characters = [
        chr(code_point)
        for code_point in range(0x20000)
        if not 0xD800 <= code_point <= 0xDFFF
    ]
    samples = [f"{character}'s  {character}" for character in characters]
    texts = [
        "".join(samples[start : start + 64]) for start in range(0, len(samples), 64)
    ]
    assert get_token_counts(encoding, texts) == by_library(texts)


def test_count_tokens_handles_edge_cases_and_long_texts(spark, encoding, by_library):
    long_word = "".join(filter(str.isalpha, generate_prose(3000, 1)))
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(100_000, 2),
        long_word,
        " " * 5001,
        "a" * 4097,
        "=" * 1000,
        "<|endoftext|>" * 3,
    ]
    actual = sorted(
        map(tuple, count_tokens(documents(spark, enumerate(texts)), encoding).collect())
    )
    assert actual == list(
        zip(
            range(len(texts)),
            (len((text or "").encode()) for text in texts),
            by_library(texts),
        )
    )


def test_job_counts_all_documents_without_shuffle(spark, data_dir, by_library):
    texts = index_by("doc_id", jobs.load(spark, data_dir, "documents"), "text")
    result_df = jobs.token_counts(spark, data_dir)
    expected = {
        doc_id: (count, count > 512)
        for doc_id, count in zip(texts, by_library(texts.values()))
    }
    assert {
        row.doc_id: (row.n_tokens, row.over_limit) for row in result_df.collect()
    } == expected
    assert "Exchange" not in get_query_plan(result_df)


def test_rejects_non_byte_level_vocabulary(path):
    with pytest.raises(ValueError, match="byte-level BPE"):
        BytePairEncoding.from_file(path.with_name("word_bpe_49k.json"))
