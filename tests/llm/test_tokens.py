"""Test that tokenizing distinct words and stems yields the same token IDs as tokenizing full texts."""

import os

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from graphwake.llm import tokens

FRAGMENTS = [
    *(
        "word",
        "Word",
        "UNHEARDOF",
        "J",
        "s",
        "ll",
        "7",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ),
    *".,;:!?'^-",
    *" \t\n\x1c\xa0",
    *"\xc9\u0130\u03a3\N{COMBINING CARON}\U0001f600",
]


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )


@pytest.fixture(scope="module", params=[False, True], ids=["words", "stems"])
def encoder(tokenizer, request) -> tokens.Encoder:
    """Share one encoder across all examples so that its word cache carries over between them."""
    return tokens.Encoder(tokenizer.to_str(), by_word=True, uncased=request.param)


@settings(deadline=None, database=None, max_examples=300)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=6,
    ),
    known_bytes=st.sampled_from([1000, 1 << 20]),
)
def test_word_caching_and_eviction_preserve_token_ids(
    tokenizer, encoder, texts, known_bytes
):
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(tokens, "_KNOWN_BYTES", known_bytes)
        ((_, ids, counts),) = encoder.encoded(pa.array(texts))
    assert ids.dtype == "<u4"
    assert (ids.tolist(), counts.tolist()) == (
        sum(expected, []),
        [len(token_ids) for token_ids in expected],
    )
