import pyarrow as pa
import pytest

from clickloom.llm.word_hashes import tokenize_and_hash
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, split_words


@pytest.mark.parametrize("text_type", [pa.string(), pa.large_string()])
def test_word_hashes_are_consistent_and_do_not_collide(text_type):
    # Synthetic words across a range of lengths that differ by one byte or only in length.
    similar_words = [
        "a" * size + "b" + "a" * suffix_size
        for size in range(60)
        for suffix_size in range(60)
    ]
    similar_words += [char * size for char in "a\0я" for size in range(1, 70)]
    latin1_text = "x".join(map(chr, range(256)))
    texts = [
        "",
        " ".join(similar_words),
        " \t",
        "\n\r".join(similar_words[::-1]),
        latin1_text,
        generate_text(1),
        "a",
        "a",
        "",
    ]
    texts += [text or "" for text in EDGE_CASE_TEXTS]

    hashes, counts = tokenize_and_hash(pa.array(["left out", *texts], text_type)[1:])
    words = [word for text in texts for word in split_words(text)]
    assert counts.tolist() == [len(split_words(text)) for text in texts]
    assert (
        len(set(zip(words, hashes, strict=True)))
        == len(set(words))
        == len(set(hashes >> 16))
    )


@pytest.mark.parametrize("texts", [[], [""], ["", " \n"]])
def test_texts_without_words_have_no_hashes(texts):
    hashes, counts = tokenize_and_hash(pa.array(texts, pa.string()))
    assert (hashes.tolist(), counts.tolist()) == ([], [0] * len(texts))
