import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from postsieve.llm import tokens
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, generate_text

FRAGMENTS = [*" \n\t\r.,'aZ7é日🙂\x00\x1c\x85\xa0  　", "'s", "'re", "<|endoftext|>"]
TEXTS = (
    st.none()
    | st.text()
    | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join)
)


@pytest.fixture(scope="module")
def encoder(tokenizer_dir):
    return tokens.TokenEncoder(
        (tokenizer_dir / tokens.DEFAULT_TOKENIZER).read_text(), end_id=2
    )


def encode_texts(encoder: tokens.TokenEncoder, texts: list) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(["before", *texts], pa.string())[1:])
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


@settings(max_examples=300, deadline=None)
@given(st.lists(TEXTS, min_size=1, max_size=5))
def test_per_word_encoding_matches_full_text_encoding(encoder, token_ids, texts):
    assert encode_texts(encoder, texts) == [[*token_ids(text), 2] for text in texts]


def test_cache_eviction_does_not_change_token_ids(encoder, token_ids, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_IDS", 100)
    for seed in range(3):
        assert encode_texts(encoder, [generate_text(seed, 200)]) == [
            [*token_ids(generate_text(seed, 200)), 2]
        ]


def test_tokenizer_with_normalizer_encodes_full_texts(tokenizer_dir):
    tokenizer_json = (tokenizer_dir / "word_bpe_49k.json").read_text()
    texts = [text for _, text in EDGE_CASE_DOCUMENTS[:5]]
    tokenizer = Tokenizer.from_str(tokenizer_json)
    expected = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 9]
        for text in texts
    ]
    assert (
        encode_texts(tokens.TokenEncoder(tokenizer_json, end_id=9), texts) == expected
    )
