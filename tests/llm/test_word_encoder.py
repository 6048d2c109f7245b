import os
import random

import numpy as np
import pyarrow as pa
import pytest

from reelfit.llm.word_encoder import WordEncoder

# Letters, marks and spaces that tokenizers treat in their own ways.
PIECES = ["İ", "I", "ı", "ß", "é", "e\u0301", "ﬁ", "Å", "Ω", "中", "a", "the", "Word", ".", ",", "!", "'", " ", "  ", "\n", "\t", "\u00a0", "7", "-", "😀"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_the_library_on_random_texts(name):
    encoder = WordEncoder(open(os.path.join(os.environ["TOKENIZER_DIR"], name)).read())
    draw = random.Random(3)
    texts = ["DİYARBAKIRİ.", "İ,İ.", *("".join(draw.choices(PIECES, k=draw.randint(0, 12))) for _ in range(20_000))]
    ids, counts = encoder.encode(pa.array(texts, pa.large_string()))
    want, want_counts = encoder.encode_whole(texts)
    wrong = np.flatnonzero(counts != want_counts)
    assert not len(wrong), texts[wrong[0]]
    places = np.repeat(np.arange(len(texts)), counts)[ids != want]
    assert not len(places), texts[places[0]]
