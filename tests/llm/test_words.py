"""Tests that vectorized word tokenization matches Python's ``bytes.split``."""

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from gaugeboard.llm import batches
from gaugeboard.llm.words import TokenizedTexts, rolling_hashes

TEXTS_STRATEGY = st.lists(
    st.text(st.sampled_from("aaaaaaaab\0é \n"), max_size=60), min_size=1, max_size=6
)


@given(TEXTS_STRATEGY)
def test_tokenization_matches_split_without_hash_collisions(texts):
    tokenized = TokenizedTexts(pa.array(texts))
    expected = [text.encode().split() for text in texts]
    all_words = [word for words in expected for word in words]
    assert tokenized.counts.tolist() == [len(words) for words in expected]
    assert tokenized.spaced()[0] == b"".join(word + b" " for word in all_words)
    assert (
        len(set(zip(all_words, tokenized.hashes)))
        == len(set(all_words))
        == len(set(tokenized.hashes))
    )
    bigrams = [bigram for words in expected for bigram in zip(words, words[1:])]
    hashes = rolling_hashes(tokenized.hashes, 2)[tokenized.window_starts(2)]
    assert (
        len(set(zip(bigrams, hashes, strict=True)))
        == len(set(bigrams))
        == len(set(hashes))
    )


def test_slice_batches_limits_size_and_preserves_rows():
    texts = ["a" * 300_000] * 9 + ["b" * 5_000_000, "", "c"]
    slices = list(batches.slice_batches([pa.record_batch({"text": texts})]))
    assert [text for batch in slices for text in batch["text"].to_pylist()] == texts
    assert max(map(len, slices)) <= 4
