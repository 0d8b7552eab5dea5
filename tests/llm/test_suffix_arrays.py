from hypothesis import given, settings
from hypothesis import strategies as st

from tripleloom.llm.suffix_arrays import SuffixSearch, SuffixArray, EncodedTexts
from tripleloom.llm.words import WHITESPACE, TokenizedTexts


def texts_from_letters(texts: list[str]) -> EncodedTexts:
    """Encode each letter as a word.

    Word positions then equal character offsets in the texts joined by a one-character separator.
    """
    return EncodedTexts(
        TokenizedTexts([" ".join(text).encode() for text in texts], WHITESPACE)
    )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    training=st.lists(st.text("ab", max_size=40), min_size=1, max_size=4),
    tests=st.lists(
        st.text("ab", max_size=20) | st.text("abc", max_size=20), max_size=3
    ),
    most_words=st.integers(1, 25),
)
def test_finds_longest_match_and_all_occurrences_for_each_suffix(
    training, tests, most_words
):
    suffix_array = SuffixArray(
        texts_from_letters(training), max(map(len, tests), default=0)
    )
    search = SuffixSearch(suffix_array, texts_from_letters(tests))
    starts = search.tests.word_positions()
    lengths, ranges = search.longest_matches(starts, most_words)

    corpus, query = "|".join(training), "#".join(tests) + "#"
    assert len(starts) == sum(map(len, tests))
    for start, length, (low, high) in zip(starts, lengths, ranges.T):
        assert length == max(
            n for n in range(most_words + 1) if query[start : start + n] in corpus
        )
        match = query[start : start + length]
        positions = [
            i for i in range(len(corpus)) if match and corpus.startswith(match, i)
        ]
        assert sorted(suffix_array.suffixes[low:high]) == positions
